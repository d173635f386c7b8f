"""Each corpus operator against a plain version of it, on small texts made up here."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm.additive_quality import fit_additive, text_features
from meterlake.llm.components import connected_components
from meterlake.llm.decontamination import find_contamination
from meterlake.llm.importance import rate_documents
from meterlake.llm.languages import identify_languages, learn_profiles
from meterlake.llm.line_templates import drop_recurring_lines
from meterlake.llm.mixing import mix_sources, source_targets
from meterlake.llm.near_duplicates import connect_in_groups, find_near_duplicates
from meterlake.llm.queries import sized_records, word_count
from meterlake.llm.repeated_passages import remove_repeats
from meterlake.llm.shards import shard_records
from meterlake.llm.toxicity import learn_toxicity, toxicity

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words, vocabulary=3000):
    """Made-up text of random words."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words)).translate(str.maketrans("0123456789", "abcdefghij"))


ODD = [None, "", "   \n\t ", "one", "é", "One two", "x " * 3000, "\n\n", "a\x0bb\x85c"]


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_decontamination_equals_plain_search(spark, documents):
    items = [(1, prose(1, 30)), (2, "Alpha, beta gamma!"), (3, None), (4, "..."), (5, prose(5, 10)), (5, prose(6, 12)), (None, "lone")]
    texts = [*ODD, prose(1, 30).upper(), prose(9, 50) + " alpha-BETA gamma " + prose(10, 70), prose(11, 5) + " " + " ".join(prose(1, 30).split()[4:17]) + "; lone", prose(5, 10), prose(5, 9), "alpha " * 200 + "beta gamma"]
    found = rows(find_contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string"), portion_bytes=100))

    def words(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for item, item_text in items:
            test = words(item_text)
            n = min(10, len(test))
            tests = {tuple(test[k : k + n]) for k in range(len(test) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in tests:
                    hit |= set(range(k, k + n))
                    names.add(str(item))
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(names), bool(hit)), text


def test_quality_rules_count_and_tell_domains_apart(spark, documents):
    draw = random.Random(3)
    good = [" ".join(draw.choices("the river runs past an old mill where people met".split(), k=25)) + " " + prose(i, 60) for i in range(60)]
    junk = [" ".join(f"{w}###" for w in prose(i + 500, 90).split()) for i in range(20)]
    texts = [*good, *junk, *ODD, "A b\nc $ d\nA b\n\n\nc $ d"]
    found = rows(rate_documents(documents(texts), spark.range(40).toDF("doc_id")))
    assert [i for i in range(len(texts)) if found[i].kept] == list(range(60))
    for i, text in enumerate(texts):
        own = SPACED.findall(text or "")
        triples = Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        repeated = {k + j for k in range(len(own) - 2) if triples[tuple(own[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_each_ratio_depends_on_its_own_text(documents, spark, parts):
    texts = [None, "", prose(1, 70), "", None, "ab", "c", prose(2, 80), *[prose(i, 60 + i) for i in range(3, 40)], "é", "", None]
    trusted = range(2, 20)
    found = rows(rate_documents(documents(texts).repartition(parts), spark.createDataFrame([(i,) for i in [*trusted, 2]], "doc_id long")))

    def grams(text):
        data = (text or "").encode()
        return [(int.from_bytes(data[k : k + 3], "little") * 0x9E3779B1 % 2**32) >> 16 for k in range(len(data) - 2)]

    raw, good = Counter(g for t in texts for g in grams(t)), Counter(g for i in trusted for g in grams(texts[i]))
    share = {g: n / raw.total() for g, n in raw.items()}
    weight = {g: np.log((good[g] + 1000 * p) / (good.total() + 1000) / p) for g, p in share.items()}
    for i, text in enumerate(texts):
        own = [weight[g] for g in grams(text)]
        ratio = sum(own) / len(own) if own else 0
        assert found[i].ratio == pytest.approx(ratio, abs=1e-9), text
        assert found[i].kept == (len((text or "").split()) >= 50 and ratio >= -0.05)


def test_languages_of_held_out_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs.where(held), learn_profiles(docs.where(~held)))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_without_letters_or_training(documents):
    docs = documents([*ODD, "12 34 …"]).withColumn("lang", F.when(F.col("doc_id") == 6, "xx"))
    found = rows(identify_languages(docs, learn_profiles(docs)))
    assert [found[i].lang_pred for i in (0, 1, 2, 7, 9)] == ["und"] * 5
    assert found[6].lang_pred == found[3].lang_pred == "xx" and found[6].score == 1
    assert {r.lang_pred for r in identify_languages(docs, learn_profiles(docs.where("false"))).collect()} == {"und"}


def near_copy(text, seed, edits):
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates_equal_all_pairs(documents, block):
    base, other = prose(1, 150), prose(2, 40)
    common = prose(77, 30)
    texts = [*ODD, *[near_copy(base, i, i % 8) for i in range(60)], *[other] * 9, *[near_copy(other, i, 1) for i in range(9)], *[common + " " + prose(i, 90) for i in range(100, 140)], "One TWO"]
    found = rows(find_near_duplicates(documents(texts), length=3, percent=85, block=block))
    sets = []
    for text in texts:
        own = SPACED.findall((text or "").lower())
        sets.append({tuple(own[k : k + 3]) for k in range(max(len(own) - 2, min(len(own), 1)))})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].kept for i in range(len(texts))] == [g == i for i, g in enumerate(group)]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_members_of_a_large_group_meet_in_two_blocks_each(spark):
    compared = spark.sparkContext.accumulator(0)
    members = spark.range(1200).selectExpr("1L AS group", "1200L AS size", "id AS node")

    def all_alike(values, starts, labels):
        compared.add(len(values))
        return [(i, i + 1) for i in range(len(values) - 1) if i + 1 not in starts]

    found = connect_in_groups(members, lambda rows: rows.withColumn("values", F.array("node")), 100, all_alike).collect()
    assert {r.component for r in found} == {0} and len(found) == 1199
    assert compared.value == 2400  # not a copy for each of twelve blocks


def test_near_duplicates_with_null_and_repeated_ids(documents):
    text = prose(1, 50)
    found = find_near_duplicates(documents([(5, text), (5, text), (None, text), (None, prose(2, 50)), (7, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found if r.component_id) == [(0, 5, False), (5, 5, True), (5, 5, True), (7, 5, False)]
    assert [r.kept for r in found if r.component_id is None] == [True]
    assert find_near_duplicates(documents([])).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (50, 51), (51, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 30)} | {51: 50}


def test_shards_are_even_and_keep_groups(documents):
    texts = [*ODD, *[prose(i, 5 + i % 60) for i in range(900)], *["a copy of one text"] * 400, *[prose(i, 30) for i in range(20) for _ in range(3)]]
    dealt = shard_records(sized_records(documents(texts)), shards=10).toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == len(texts) and len(sizes) == 10 and sizes.max() - sizes.min() < 100 + dealt["size"].max()
    assert all(sorted(own) == list(range(len(own))) for _, own in dealt.groupby("shard")["slot"])
    fits = dealt.groupby("key")["size"].transform("sum") <= sizes.sum() / 10
    assert (dealt[fits].groupby("key")["shard"].nunique() == 1).all(), "a group that fits a shard stays whole"
    first = dealt[dealt.doc_id == 9].iloc[0]
    assert first["size"] == len(texts[9].encode()) + 16 and first.text_crc32 == zlib.crc32(texts[9].encode())
    assert shard_records(sized_records(documents([]))).count() == 0


@pytest.mark.parametrize("copies", [0, 30, 90, 200, 2000])
def test_large_groups_leave_shards_even(documents, copies):
    dealt = shard_records(sized_records(documents([*[prose(i, 20) for i in range(1000)], *["one text of some words"] * copies, *["another text"] * copies])), shards=8).toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.mean() and sizes.min() > 0.95 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in dealt.groupby("shard")["slot"])


def test_blank_lines_of_any_kind_stay(documents):
    texts = [f"{prose(i, 5)}\r\n\r\n\t\n \t \nsee page {i} of it\r\n" for i in range(20)]
    found = rows(drop_recurring_lines(documents(texts)))
    assert all(r.n_dropped == 1 and r.text == texts[i].replace(f"see page {i} of it\r\n", "") for i, r in found.items())


def test_quality_model_finds_an_interaction():
    draw = np.random.default_rng(1)
    features = draw.random((4000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 2] > 0.4)).astype(float)
    model = fit_additive(features[:3000], labels[:3000])
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert (0, 2) in model.pairs


def test_features_of_odd_texts(documents):
    found = rows(text_features(documents(ODD)))
    assert len(found) == len(ODD) and np.isfinite([r.features for r in found.values()]).all()
    assert not any(found[0].features) and not any(found[1].features)


def test_targets_share_what_full_sources_leave():
    sizes = {"b": 100, "a": 10, None: 100, "c": 100}
    targets = source_targets(sizes)  # a: 5, b: 2, c: 1, null: 5
    assert targets["a"] == 20 and targets[None] == 200
    assert targets["b"] == pytest.approx(2 * targets["c"]) and sum(targets.values()) == pytest.approx(1.5 * 310)


def test_mix_meets_targets(documents):
    docs = documents([*ODD, *[prose(i, 1 + i * i % 90) for i in range(600)]]).withColumn("size", word_count())
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 3 == 0, "big").when(F.col("doc_id") % 7 == 0, "small").when(F.col("doc_id") % 5 == 0, "é"))
    mixed = mix_sources(docs, stratum=100)
    first, second = mixed.toPandas(), mix_sources(docs, stratum=100).toPandas()
    assert first.sort_values("doc_id")["copies"].tolist() == second.sort_values("doc_id")["copies"].tolist()
    assert len(first) == docs.count() and first["copies"].between(0, 2).all()
    for (_, target), own in first.groupby(["source_size", "target"]):
        assert (own["size"] * own["copies"]).sum() == pytest.approx(target, rel=0.02)
    assert mix_sources(docs.where("false")).count() == 0


def test_quality_rules_learn_from_all_trusted_documents(spark):
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    ratios = rate_documents(docs, docs).agg(F.max(F.abs("ratio"))).first()
    assert ratios[0] < 1e-9, "both domains are the same"


def test_recurring_templates_are_dropped(documents):
    texts = [f"{prose(i, 12)}\nPrinted on {i} May by the office\n{prose(i + 90, 3)}" for i in range(12)]
    found = rows(drop_recurring_lines(documents([*texts, *[texts[0]] * 3, *["same line here\nagain"] * 30, *ODD])))
    assert found[4].text == f"{prose(4, 12)}\n{prose(94, 3)}" and (found[4].n_lines, found[4].n_dropped) == (3, 1)
    assert found[20].n_dropped == 0, "copies of one text count once"
    assert found[45].text is None and found[46].text == ""


def test_lines_that_only_start_alike_are_kept(documents):
    # Sentences and table rows made up for the test.
    texts = [f"I think that {prose(i, 1 + i % 3)}\n{i} {i * 7} {i}.5\n{1900 + i}\n0 0 0" for i in range(45)]
    found = rows(drop_recurring_lines(documents(texts)))
    assert all(found[i].text == text.removesuffix("\n0 0 0") for i, text in enumerate(texts))


def test_templates_with_variable_words_are_found_among_other_lines(documents):
    # Notices and other lines made up for the test.
    notices = [f"This file is part of {prose(i, 1)} and comes without warranty" for i in range(15)]
    credits = [f"This file is kept by {prose(i + 50, 1)} for all our readers" for i in range(15)]
    others = [f"This file is {prose(i + 100, 7)}" for i in range(15)]
    phrases = [f"I think that {('it', 'the', 'she')[i % 3]} {prose(i + 200, 1)} {('is', 'was', 'of', 'to')[i % 4]} {prose(i + 300, 1)}" for i in range(240)]
    found = rows(drop_recurring_lines(documents([*notices, *credits, *others, *phrases])))
    assert {i for i in found if found[i].n_dropped} == set(range(30))


def test_toxicity_from_positive_and_unlabelled_texts(spark, documents):
    rude = ["grumblefoot", "snotwit", "mudbrain"]  # made-up insults
    texts = [prose(i, 60) + (" " + rude[i % 3] + " " + rude[i % 2] if i % 5 == 0 else "") for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 700)], "doc_id long, toxic int")
    docs = documents([*texts, *ODD])
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity(learn_toxicity(docs, labels), F.col("text"))).collect()}
    right = [(scores[i] > 0.5) == (i % 5 == 0) for i in range(700, 1000)]
    assert np.mean(right) > 0.97 and scores[1000] < 0.5
    blank = learn_toxicity(docs, labels.where("false"))
    assert {r[0] for r in docs.select(toxicity(blank, F.col("text"))).collect()} == {0.5}


@pytest.mark.parametrize("chunk_bytes", [4 << 20, 3000])
def test_repeated_passages_equal_plain_search(documents, chunk_bytes):
    shared = prose(1, 55)
    texts = [*ODD, *[prose(i, 40) + " " + shared + "\n" + prose(i + 50, 40) for i in range(10, 22)], shared, " ".join(shared.split()[10:30]), " ".join(shared.split()[10:29]), "a b " * 60, "b a " * 40, *[near_copy(prose(5, 200), i, 3) for i in range(8)], prose(3, 300, 2)]
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    found = rows(remove_repeats(documents([(i, texts[i]) for i in order]), chunk_bytes=chunk_bytes))
    seen = set()
    for i, text in enumerate(texts):
        own = SPACED.findall(text or "")
        removed = set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            removed |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        left = " ".join(w for k, w in enumerate(own) if k not in removed)
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(own), len(removed), left), text
    assert remove_repeats(documents([])).count() == 0
