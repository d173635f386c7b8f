"""Cleaning-chain jobs over the raw-record tables against reference SQL."""

import pytest

from meterlake.plans import ingest as I
from tests.compare import assert_same_bag, duck, spark_rows

WITH_SQL = [
    "check_headers", "map_columns", "fill_anonymous", "parse_amount", "parse_timestamp",
    "split_rejects", "union_inputs", "truncate_to_width", "truncation_report",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same_bag(spark_rows(getattr(I, name)(spark, tables)), duck(tables, getattr(I, name.upper() + "_SQL")))


def _json_normalised(df, column="other_fields_json"):
    import json

    df = df.copy()
    df[column] = [None if v is None else json.dumps(json.loads(v), sort_keys=True) for v in df[column]]
    return df


@pytest.mark.parametrize("name", ["pack_extras", "clean_usage_records", "load_with_user_steps"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_columns_match_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    got = _json_normalised(spark_rows(getattr(I, name)(spark, tables)))
    want = _json_normalised(duck(tables, getattr(I, name.upper() + "_SQL")))
    assert_same_bag(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_report_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_bag(spark_rows(I.reject_report(spark, tables)), duck(tables, I.REJECT_REPORT_SQL))


@pytest.mark.parametrize("name", ["legacy_rejects", "upgrade_legacy_tables"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_legacy_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same_bag(spark_rows(getattr(I, name)(spark, tables)), duck(tables, getattr(I, name.upper() + "_SQL")))
