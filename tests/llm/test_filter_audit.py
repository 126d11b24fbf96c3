"""Filter orders against a loop that applies every order to every document. All texts are made up."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from jobsift.llm import filter_audit


def fails(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in smaller,
    }
    return {name for name, failed in found.items() if failed}


def plain_audit(rows):
    """rows: doc_id, text, lang, good, toxic."""
    judged = [(lang or "", fails(text or "", {t or "" for i, t, *_ in rows if None not in (i, doc_id) and i < doc_id}), good, toxic)
              for doc_id, text, lang, good, toxic in rows]
    found, shapley = {}, {}
    for part in {part for part, *_ in judged}:
        for order in permutations("ABCDE"):
            left = [row for row in judged if row[0] == part]
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                failing = [row for row in judged if row[0] == part and name in row[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                found[part, "".join(order), step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(row[1] == {name} for row in failing),
                    sum(bool(row[2]) for row in removed), sum(bool(row[3]) for row in removed))
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_every_order_equals_a_plain_loop(spark):
    rnd = random.Random(1)
    make = lambda: " ".join(rnd.choice(["a", "B", "ß", "#", "🙂", *map(str, range(400))]) for _ in range(rnd.choice([0, 3, 199, 200, 201, 450])))
    texts = [make() for _ in range(30)] + ["x y " * 150, "A" * 3 + "é" * 97, None, "", None]
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", None, ""]), rnd.choice([True, False, None]), rnd.random() < 0.3) for i in range(90)]
    rows += [(None, texts[0], "en", True, False), rows[5], rows[5], (95, "", "only one", None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean, toxic boolean")
    judged = filter_audit.document_failures(frame).join(
        frame.groupBy("doc_id").agg(F.first("good").alias("good"), F.first("toxic").alias("toxic")), "doc_id", "left")
    want = plain_audit([row if row[0] is not None else (*row[:3], None, None) for row in rows])
    got = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit_orders(judged, "ABCDE").collect()}
    assert got == want and len(got) == 120 * 5 * 4


def test_lattice_counts_every_order():
    edges = filter_audit.lattice_edges(5)
    assert len(edges) == 80
    assert all(sum(ways for before, own, ways in edges if before.bit_count() == n) == 120 for n in range(5))


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    flagged = lambda rows: filter_audit.document_failures(rows).withColumns({"good": F.lit(None).cast("boolean"), "toxic": F.lit(True)})
    rows = filter_audit.audit_orders(flagged(odd_documents), "ABCDE").collect()
    assert len(rows) == 600 and {row.part for row in rows} == {""} and all(row.good_lost == 0 for row in rows)
    assert all(row.kept + row.removed <= odd_documents.count() for row in rows)
    assert filter_audit.audit_orders(flagged(no_documents), "ABCDE").count() == 0
