"""Word and line rules against plain Python; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from cardwatch.llm import line_rules

SPACE = " \t\n\x0b\x0c\r"


def solid(line):
    return line.translate(dict.fromkeys(map(ord, SPACE)))


def by_hand(docs, max_documents, min_left):
    """The expected rows, from plain loops over all texts."""
    holders = defaultdict(set)
    for _, text, host in docs:
        for line in (text or "").split("\n"):
            holders[host or "", solid(line).lower()].add(text or "")
    for doc_id, text, host in docs:
        text, lines = text or "", (text or "").split("\n")
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        common = [bool(solid(x)) and len(holders[host or "", solid(x).lower()]) > max_documents for x in lines]
        chars, gone = len(solid(text)), sum(len(solid(x)) for x, c in zip(lines, common) if c)
        worded = [x for x in lines if solid(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        yield (
            doc_id, len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), len(worded) - len(set(worded)), len(repeated),
            failed, not failed and chars - gone >= min_left * chars, gone, "\n".join(x for x, c in zip(lines, common) if not c),
        )


def test_equals_plain_rules(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b#", "Ünï", "<c>", "𝄞d", "e\x0bf", "g h", "*"]
    shared = ["Read  more here now", "read more\there NOW", "© terms of use"]
    docs = [(None, None, None), (1, "", "h"), (1, "", "h"), (2, " \n\t\n", "h"), (3, "long " * 9000, "h"), (4, "end\n\nend\nend ", None)]
    for i in range(5, 150):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 12))) for _ in range(rng.randint(0, 6))]
        text = "\n".join(lines + rng.sample(shared, rng.randint(0, 2)))
        docs += [(i, text, rng.choice(["h", "i", None]))] * rng.choice([1, 1, 1, 3])
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    table = table.selectExpr("*", "1 as key", "2 as salt", "3 as removed").repartition(5)
    found = line_rules.line_rules(table, max_documents=4, min_left=0.7)
    assert Counter(map(tuple, found.collect())) == Counter(by_hand(docs, 4, 0.7))
    assert line_rules.line_rules(table.limit(0)).isEmpty()


def test_runs_no_python(spark):
    plan = line_rules.line_rules(spark.createDataFrame([(1, "x", "h")], "doc_id long, text string, source string"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text
