"""Small corpora for the tests. All texts are made up."""

import random


def words(seed: int, n: int) -> str:
    """``n`` invented words in lines of twelve."""
    rng = random.Random(seed)
    found = ["".join(rng.choice(["ka", "lo", "mi", "ru", "te", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return "\n".join(" ".join(found[i : i + 12]) for i in range(0, n, 12))


ODD = [None, "", " \t\n ", "one", "two words", "a\x1cb \x85 c", "It's 42 CAFÉ, naïve... <|x|>!", "x" * 70_000, "é " * 3000]


def corpus(spark, extra=()):
    """Ordinary, odd, repeated and near-equal texts; one id is NULL, one row is repeated, and a column name clashes."""
    texts = [words(i, 30 + 17 * i) for i in range(40)] + ODD
    texts += [texts[3], texts[3] + "\n", texts[20] + " more", *extra]
    rows = [(i, t, f"src{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    rows += [(None, "no id here", "src0", "x"), rows[5]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, block string")


def empty(spark):
    return corpus(spark).limit(0)
