"""Helpers for building small test corpora."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "?!",
    "x",
    "\x00nul\x00",
    "Ünïcödé ß İstanbul 漢字かな 🙂🙂 \xa0nbsp\xa0 \u2028 \u3000 wide",
    "▁mark ▁▁ <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|> b",
    "it's  we'll   they're\n\n  indented\r\n" + " " * 70 + "far 12345 ",
    "ab" * 3000,
]

# All column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc found item_ids hash content carried kept keep_id group_size rank slice digest class"
    " class_id label node score words best toxic coded ids _salt a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words, so that different seeds share almost no phrases."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "ne",
        "ki",
        "lo",
        "wu",
        "fen",
        "gar",
        "jo",
        "vé",
        "ha",
        "pe",
        "zu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Replace or delete ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["", f"edit{seed}"])
    return " ".join(words)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs_df):
    """Add a column for each conflicting name, with that name as its value."""
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
