"""Shell-style file-name matching, as feeds select their files.

A feed names its files with a shell glob: ``*`` matches any run of characters,
``?`` one character, ``[...]`` a class and ``[!...]`` a negated class. Matching is
case-sensitive and a leading dot is an ordinary character. The glob is turned into
an anchored Java regular expression once, on the driver, so matching runs as a
plain ``rlike`` on executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLASS_ESCAPE = set("\\[]^&")


def glob_to_regex(glob: str) -> str:
    """An anchored regular expression matching exactly the names the glob matches."""
    out = []
    i, n = 0, len(glob)
    while i < n:
        c = glob[i]
        i += 1
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = i
            if j < n and glob[j] == "!":
                j += 1
            if j < n and glob[j] == "]":
                j += 1
            while j < n and glob[j] != "]":
                j += 1
            if j >= n:
                out.append(re.escape("["))
                continue
            body = glob[i:j]
            i = j + 1
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            chars = "".join("\\" + ch if ch in _CLASS_ESCAPE else ch for ch in body)
            out.append("[" + ("^" if negate else "") + chars + "]")
        else:
            out.append(re.escape(c))
    return "(?s)^" + "".join(out) + r"\z"


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_of(path: Column | str) -> Column:
    """The folder of a path, with its trailing '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"^(.*/)", 1)


def matches_glob(name: Column, glob: str) -> Column:
    return name.rlike(glob_to_regex(glob))
