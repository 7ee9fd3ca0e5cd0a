"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

from rarecast.functions.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba be ko ku li lo ma mi ne no ra ru sa si ta tu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  spaces ",
    "tabs\tand\nline\r\nends\x0band\x0cfeeds",
    "no break wide\x1cspaces\x85stay\x00inside",
    "Ünï İ ß END end 漢字 🙂🙂 é \U000e0100",
    "1234 5678 !!! ###",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate ``num_words`` random words, about 20% of them stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and"])
        return "".join(rng.choices(syllables, k=3))

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text, *positions):
    """Replace the word at each of ``positions`` with a position-specific placeholder."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def make_documents(spark, texts):
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def collect_by_id(df, column):
    return dict(df.select("doc_id", column).collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df):
    return not re.search("Python|Arrow|Pandas", get_executed_plan(df))
