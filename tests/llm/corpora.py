"""Test helpers for generating synthetic documents and reading sample data without Spark."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starloom.llm.queries import reference_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  It's   two\n\nlines,  isn't it?... \n",
    "née Müller ΣΊΣΥΦΟΣ İ 東京タワー 😀 ﬁ ｶﾞ ①",
    "no\xa0 break\N{IDEOGRAPHIC SPACE}\n wide\N{EM SPACE}  gaps\x85 \x1c here\x00",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "<|endoftext|> <s> </s> <unk> ▁marked▁▁ text▁ \N{REPLACEMENT CHARACTER}",
    "x" * 5000,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score shelf group size count ids sketch secrets n_words n_tokens node band rank label a.b`c"
).split()


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_words(rng, num_words):
    """Generate random words from a vocabulary large enough that n-grams are unlikely to repeat."""
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiouéü"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def make_long_text(num_words=400_000):
    """Generate a text that, by default, exceeds the chunk size that tasks process."""
    rng = random.Random(1)
    return " ".join(rng.choices(generate_words(rng, 3000), k=num_words))


def make_documents_df(spark, rows, clashing=False):
    """Build a DataFrame from (doc_id, text) rows, optionally with conflicting column names.

    Each extra column holds its own name as its value.
    """
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).coalesce(3)
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir, query):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(reference_sql(query.__name__)).to_arrow_table()
