"""Bulk export files with their columns and rows in any order."""

import csv
import os
import random

import pytest

from easel.sources.store_export import EXPORT_FIELDS, read_store_export

# Made-up products: handle, title, body, type, tags, vendor, price and images.
PRODUCTS = [
    ("oak", ' "Oak", old ', "<p>a\rb\r\nc\nd</p>", "landscape", "x, y", "V", "1,50", [(1, "a.jpg"), (2, "б.jpg"), (10, "c.jpg")]),
    ("", "", "", "", "", "", "", []), ("elm", "Вяз", "\\", "", "", "", "5", [(3, "only.jpg")]), ("ash", "", " ", "'", '"', ",", "", []),
]


def write(folder, end):
    rng = random.Random(2)
    rows = []
    for handle, *fields, images in PRODUCTS:
        shown = [(name, at) for at, name in images] or [("", "")]
        rows += [[handle, *(fields if k == 0 else [""] * 6), *image] for k, image in enumerate(shown)]
    rng.shuffle(rows)
    for part in range(3):
        names = [*EXPORT_FIELDS, "Gift Card", "Cost"]
        order = rng.sample(range(len(names)), len(names))
        with open(f"{folder}/part-{part}.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerows([[row[i] for i in order] for row in [names, *[[*r, "FALSE", "9"] for r in rows[part::3]]]])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_products_are_put_together(spark, scratch, end):
    os.makedirs(f"{scratch}/export")
    write(f"{scratch}/export", end)
    got = [(r.handle, r.title, r.body_html, r.product_type, r.tags, r.vendor, r.price, [tuple(i) for i in r.images]) for r in read_store_export(spark, f"{scratch}/export").collect()]
    # Where lines end in two characters, those within texts become one.
    want = [tuple(x.replace(end, "\n") if isinstance(x, str) else x for x in p) for p in PRODUCTS]
    assert sorted(got) == sorted(want)


def test_a_file_without_a_column_fails(spark, scratch):
    with open(f"{scratch}/short.csv", "w", encoding="utf-8") as f:
        f.write("Handle,Title\na,b\n")
    with pytest.raises(Exception, match="short lacks one of the columns"):
        read_store_export(spark, scratch).collect()
