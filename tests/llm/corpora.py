"""Helpers for building small test corpora. All texts, insults and credentials in them are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne su ta ri vo pe zu an el ist ung é ñ ö bra chi".split()

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """key row rows group size slot shard kept class node start end content digest place grade reason ids
    n_tokens removed severity secrets weight _salt _slice _group _range computed a.b""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random words. Texts from different seeds share almost no phrases."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice("       \n") for word in words).rstrip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, source])`` rows.

    Each of ``extra_columns`` is filled with its own name.
    """
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    table = pa.table(
        columns
        | {name: pa.array([name] * len(rows), pa.string()) for name in extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, generate_text(5, 120)),
    (5, generate_text(5, 120)),
    (6, generate_text(5, 120).replace(" ", "  ")),
    (7, generate_text(7, 60)),
    (7, generate_text(8, 60)),
    (None, generate_text(9, 60)),
    (None, None),
    (
        -8,
        "\ufeffΟΔΟΣ İstanbul ẞ e\u0301 \u0301 ﬁ 世界\u3000😀👩\u200d👧 \x00\x1c\x85\xa0 \u088f1 \U00011de0x"
        * 9,
    ),
    (
        9,
        "It's <|endoftext|>we'LL<|startoftext|> <|ENDOFTEXT|> 12345 x<|endoftext|  \n\n  #$%&|<>* </w> end  ",
    ),
    (10, "a" * 3000),
    (11, "to and fro\n" * 400),
    (2**40, generate_text(12, 30_000)),
]
