"""Synthetic training data for secret detection, for teams with no reviewed findings yet.

Random credentials and similar-looking non-secrets are inserted into passages from the corpus, so
the model sees the corpus vocabulary both as context and inside non-secret identifiers. None of the
credentials are real.
"""

from __future__ import annotations

import re
import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import bounded_sample, text_or_empty

PASSAGE_CHARS = 300

# Publicly documented access token prefixes, and the alphabets used to generate tokens.
TOKEN_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ xoxb- AIza ASIA npm_ hf_ SG. eyJ"
).split()
BASE62 = string.ascii_letters + string.digits
ALPHABETS = [
    BASE62,
    BASE62 + "+/",
    BASE62 + "-_",
    string.ascii_letters,
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
]

# Keywords that precede a value, split by whether they suggest a credential.
SECRET_CUES = [
    "key",
    "API key",
    "Bearer",
    "auth",
    "credential",
    "pwd",
    "ACCESS_KEY",
    "secret is",
]
NON_SECRET_CUES = [
    "id",
    "checksum",
    "see",
    "file",
    "request",
    "version",
    "name",
    "ORDER_NO",
    "build",
]
COMMON_WORDS = (
    "account address application buffer client config content count create data default document "
    "element error event factory find format get handler image index input item library list "
    "manager message model network number object output page process query read report request "
    "response result server service set source string system table test update user value window"
).split()


def generate_synthetic_findings(
    docs: DataFrame, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``before``, ``candidate``, ``after`` and ``is_secret``.

    Half of the rows are secrets. At most ``count`` passages of `PASSAGE_CHARS` characters are
    collected, each from a random offset in its document. If the corpus has no text, the cue keyword
    is a finding's only context.
    """
    text = text_or_empty("text")
    start = (
        F.pmod(F.xxhash64(text), F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1)))
        + 1
    )
    passage_col = F.substring(text, start.cast("int"), PASSAGE_CHARS)
    passages = docs.select("doc_id", passage_col.alias("part"))
    sample = sorted(
        row.part for row in bounded_sample(passages, count, "doc_id").collect()
    ) or [""]

    rng, findings = Random(seed), []
    for i in range(count):
        passage = rng.choice(sample)
        is_secret = i % 2 == 0
        insert_at = passage.rfind(" ", 0, rng.randint(0, len(passage))) + 1
        cue, candidate = (
            _generate_secret(rng) if is_secret else _generate_non_secret(rng, passage)
        )
        quote = rng.choice(["", "", "", '"', "'"])
        prefix = cue + rng.choice([" ", ": ", " = ", "="]) if cue else ""
        findings.append(
            {
                "before": rng.choice([passage[:insert_at]] * 9 + [""]) + prefix + quote,
                "candidate": candidate,
                "after": quote
                + rng.choice([" ", " ", ". ", ", ", "\n"])
                + passage[insert_at:],
                "is_secret": is_secret,
            }
        )
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(findings))


def _generate_secret(rng: Random) -> tuple[str, str]:
    if rng.random() < 0.1:
        return rng.choice(SECRET_CUES), _generate_opaque_id(rng)
    alphabet = rng.choice(ALPHABETS)
    lengths = (rng.randint(16, 48) for _ in range(rng.choice([1] * 8 + [2, 3])))
    body = rng.choice(".-").join("".join(rng.choices(alphabet, k=k)) for k in lengths)
    prefix = rng.choice(["", rng.choice(TOKEN_PREFIXES)])
    padding = rng.choice(["", "=", "=="]) if "+" in alphabet else ""
    return rng.choice(["", rng.choice(SECRET_CUES)]), prefix + body + padding


def _generate_opaque_id(rng: Random) -> str:
    """Generate a UUID string that can only be classified as secret or not from its context."""
    value = uuid.UUID(int=rng.getrandbits(128))
    return rng.choice([str(value), value.hex.upper(), value.hex])


def _generate_non_secret(rng: Random, passage: str) -> tuple[str, str]:
    if rng.random() < 0.15:
        return rng.choice(["", rng.choice(NON_SECRET_CUES)]), _generate_opaque_id(rng)
    vocabulary = rng.choice(
        [re.findall("[a-z]{3,}", passage) or COMMON_WORDS, COMMON_WORDS]
    )
    words = rng.choices(vocabulary, k=rng.randint(2, 5))
    randint = rng.randint
    date = f"{randint(1990, 2035)}-{randint(1, 12):02}-{randint(1, 28):02}"
    pascal_case = "".join(map(str.capitalize, words))
    convert_case = rng.choice([str.lower, str.capitalize, str.upper])
    candidates = [
        rng.choice("_-.").join(words),
        "_".join(words).upper(),
        f"{'_'.join(words)}{rng.choice(['', '_', '_v'])}{randint(1, 2030)}",
        pascal_case + rng.choice(["", str(randint(1, 64))]),
        words[-1] + pascal_case,
        rng.choice(["", "/", "./"])
        + "/".join(words)
        + rng.choice(["", ".py", ".html"]),
        f"//www.{words[0]}.org/{'/'.join(words[1:])}/{randint(1, 99999)}",
        f"{words[0]}{randint(0, 99)}.{words[1]}.{rng.choice(['com', 'org', 'net'])}",
        f"{convert_case(words[0] + words[1])}.{randint(0, 99):02}",
        ".".join(str(randint(0, 255)) for _ in range(4)),
        rng.choice([f"{date}T{randint(0, 23):02}", f"{words[0]}-{date}.csv"]),
        f"{words[0]}-{randint(0, 12)}.{randint(0, 30)}.{randint(0, 99)}",
        f"{words[0][:3].upper()}-{randint(1990, 2035)}-{randint(0, 999999):06}",
        f"+{randint(1, 99)}-{randint(100, 999)}-{randint(100, 999)}-{randint(0, 9999):04}",
        str(rng.choice([rng.getrandbits(randint(40, 64)), rng.uniform(0, 1000)])),
    ]
    cue = rng.choice(["", "", rng.choice(NON_SECRET_CUES), rng.choice(SECRET_CUES)])
    return cue, rng.choice(candidates) + rng.choice([""] * 9 + ["="])
