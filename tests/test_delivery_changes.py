"""What corrected deliveries changed, against a plain comparison; the small deliveries are made up."""

import re
from collections import Counter, defaultdict

from cardwatch.plans import loading
from cardwatch.schema import REQUIRED_COLUMNS
from tests.test_landed import deliveries


def plain_changes(files, lines):
    """Parses every delivery by itself and subtracts the counts of its transactions."""
    texts = defaultdict(list)
    for delivery, _, line in sorted(lines):
        texts[delivery].append(line.removesuffix("\r"))

    def parse(delivery):
        first, *rest = texts[delivery] or [""]
        names = [re.sub('^"(.*)"$', r"\1", n) for n in first.split(",")]
        if sorted(names) != sorted(REQUIRED_COLUMNS):
            return None
        found = Counter()
        for line in filter(None, rest):
            cells = [re.sub('^"(.*)"$', r"\1", c).strip(" ") for c in line.split(",")]
            try:
                values = [None if c in ("", "NA", "NaN") else float(c) for c in cells]
            except ValueError:
                return None
            named = dict(zip(names, values, strict=False))
            if len(cells) != len(names) or named["Class"] not in (0, 1):
                return None
            found[tuple(named[c] for c in REQUIRED_COLUMNS)] += 1
        return found

    out, last = [], {}
    for name, _, delivery in sorted((f[1], f[2], f[0]) for f in files):
        found = parse(delivery)
        if found is None:
            continue
        if name in last:
            old, before = last[name]
            changed = [v for v in before.keys() | found.keys() if before[v] != found[v]]
            out += [(name, delivery, old, *v, before[v], found[v]) for v in changed]
        last[name] = delivery, found
    return Counter(out)


def test_changes_in_a_folder(spark, tables_root):
    for folder in ("sf0.01", "odd"):
        tables_dir = f"{tables_root}/{folder}"
        files = spark.read.parquet(f"{tables_dir}/landed_files.parquet").select("delivery_id", "file_name", "delivered_at")
        lines = spark.read.parquet(f"{tables_dir}/landed_lines.parquet").select("delivery_id", "line_no", "line")
        found = Counter(map(tuple, loading.delivery_change_log(spark, tables_dir).collect()))
        assert found == plain_changes(map(tuple, files.collect()), map(tuple, lines.collect()))
        assert found or folder == "odd"
