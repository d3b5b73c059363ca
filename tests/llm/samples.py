"""Sample data for the corpus tests. All texts, ids and addresses are synthetic."""

import random

from pyspark.sql.functions import lit

from shelfmark.schemas import TABLE_SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc variant verdict score kept rank draw bucket block slot share node component position length start "
    "offset partition runs marks key salt range host path rule width shard n_tokens pretoken digest part keep_id "
    "tree label leaf levels above root fanout item terms counts m members"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\nword\n",
    "no break space\x1c\x85",
    "Ünïcödé é ΟΔΟΣ İstanbul ß 漢字かな 🙂🙂",
    "It's 2024!! don't--'twas <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> \x00\x7f",
]


def generate_prose(seed, n_words, letters="abcdefghijklmnop", words_per_line=None):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)]
    step = words_per_line or max(1, n_words)
    return "\n".join(
        " ".join(words[i : i + step]).capitalize() + "."
        for i in range(0, n_words, step)
    )


def documents(spark, rows):
    """Create a documents DataFrame from texts (assigned ids from 0) or from (id, text, ...) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, None, None, None)[:5] for row in rows], TABLE_SCHEMAS["documents"]
    ).coalesce(3)


def add_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
