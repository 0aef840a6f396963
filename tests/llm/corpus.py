"""Synthetic documents, including the edge-case rows and columns that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, and two that need quoting.
CLASHING_COLUMNS = (
    "item size cell block start line lines doc others place position epoch score quality count "
    "stream slice rank hashes kept n_removed clean_text value path rule a.b _salt"
).split() + ["two words"]

_SYLLABLES = "ka lo mi ren tu sha vel or ni pa qué zü bri do es an".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, words_per_line: int = 25) -> str:
    """Generate text from synthetic words, with one sentence per line."""
    all_words = words(seed, num_words)
    lines = (
        all_words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)


def make_edge_case_documents() -> list[Document]:
    """Generate exact, near and chained duplicates, shared passages, blank and long texts, nulls and repeated rows."""
    article = generate_text(1, 150)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000, 500)
    edit_chain = [generate_text(4, 120)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\r\x0b\x0c ",
            "\n\n",
            "one",
            "ONE",
            "one two",
            "one\ttwo",
        ),
        *("a b c", "a  b\nc d", "nul\x00byte " * 30, "\x00" * 120, "\x00" * 60 + "x"),
        *("no break space " * 25, "É" * 40 + "é", "È" + "É" * 30 + "è", "😀 " * 45),
        *("la " * 300, "la " * 21, "x" * 15_000, "x" * 49, "x" * 50),
        *(article, article, article.upper(), article.replace(" ", "\t ")),
        f"{article}\n\n{article}",
        *(replace_random_words(article, seed, seed % 6) for seed in range(40)),
        *(
            f"{generate_text(seed, seed % 50)} {passage}\n{generate_text(-seed, 9)}"
            for seed in range(100, 150)
        ),
        *(" ".join(words(5, num_words)) for num_words in (19, 19, 20, 20, 21)),
        *(
            f"{generate_text(6, 90)}\n{generate_text(7, 30)}\n" * 4,
            generate_text(7, 30),
            generate_text(6, 12),
        ),
        *(long_text, replace_random_words(long_text, 1, 40), long_text[-900:]),
        *edit_chain,
        *(generate_text(seed, seed % 200) for seed in range(200, 260)),
    ]
    random.Random(0).shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    duplicate_rows = [(2**40, generate_text(8, 70))] * 2 + [(2**40 + 1, article)] * 2
    return [*rows, *duplicate_rows, (None, article), (None, None)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame with three partitions, in which any column can contain nulls."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    docs_df = spark.createDataFrame(arrow_table).selectExpr(
        "*",
        "if(doc_id % 5 = 0, NULL, 'en') AS lang",
        "nullif(concat('source', pmod(doc_id, 4)), 'source3') AS source",
        "bigint(length(text)) AS n_chars",
    )
    extra_columns = (
        [lit(name).alias(name) for name in CLASHING_COLUMNS] if clashing else []
    )
    return docs_df.select("*", *extra_columns).repartition(3)
