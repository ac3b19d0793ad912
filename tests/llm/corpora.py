"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  leading and trailing \n",
    "no break spaces\x1care\x85no blanks",
    "İstanbul ΟΔΟΣ Straße é 中文 😀 \x00\x01",
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row content digest salt kept host failed_rules n_words document address word bit bits count
    label node size owner version data secrets licenses token_ids score lane rank c0 _lane _lanes""".split()


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, num_replacements, seed):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def create_documents_df(spark, pairs):
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", list(pairs))
    )


def read_parquet_rows(dataset_dir, table="documents"):
    return pq.read_table(f"{dataset_dir}/{table}.parquet").to_pylist()


def write_documents(dataset_dir, rows):
    """Write ``(doc_id, text, lang, source)`` rows as the documents table in ``dataset_dir`` and return that directory."""
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    records = [dict(zip(schema.names, (*row, len(row[1] or "")))) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(dataset_dir, "documents.parquet")
    )
    return str(dataset_dir)
