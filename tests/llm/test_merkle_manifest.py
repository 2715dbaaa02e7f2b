import hashlib

from made_up_corpora import odd_docs
from pyspark.sql import functions as F

from gearwatch.llm.merkle_manifest import fold_proof, merkle_proofs, record_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_proofs(leaves: list[tuple]) -> dict:
    """Subroot, root and proof of each leaf ``(group, order, digest)``, climbing tree by tree."""
    steps = {i: [] for i in range(len(leaves))}

    def climb(nodes):
        while len(nodes) > 1:
            parents = []
            for start in range(0, len(nodes), 16):
                run = nodes[start : start + 16]
                for at, (_, members) in enumerate(run):
                    for i in members:
                        steps[i].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1 :])))
                parents.append((sha("".join(d for d, _ in run)), [i for _, m in run for i in m]))
            nodes = parents
        return nodes[0]

    groups: dict = {}
    for i, (group, order, digest) in enumerate(leaves):
        groups.setdefault(group, []).append((order is not None, order or 0, digest, i))
    tops = [climb([(d, [i]) for _, _, d, i in sorted(groups[g])]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    subroot = {i: digest for digest, members in tops for i in members}
    root = climb(tops)[0]
    return {i: (subroot[i], root, steps[i]) for i in steps}


def proofs_of(spark, rows):
    leaves = spark.createDataFrame([(i, g, o, sha(t)) for i, (g, o, t) in enumerate(rows)], "i long, group string, row long, leaf string")
    found = merkle_proofs(leaves.repartition(5), "group", "row").withColumn("folded", fold_proof(F.col("leaf"), F.col("proof")))
    return {r.i: r for r in found.collect()}


def test_proofs_equal_those_of_a_plain_tree(spark):
    sizes = {None: 1, "a": 1, "b": 16, "c": 17, "é": 33, "hot": 700, **{f"s{i}": 2 for i in range(20)}}
    rows = [(g, (i * 37) % 1009, f"{g} {i}") for g, n in sizes.items() for i in range(n)]
    found = proofs_of(spark, rows)
    for i, (subroot, root, steps) in plain_proofs([(g, o, sha(t)) for g, o, t in rows]).items():
        assert (found[i].subroot, found[i].root) == (subroot, root)
        assert [(s.before, s.after) for s in found[i].proof] == steps
        assert found[i].folded == root


def test_null_orders_and_repeated_rows_have_proofs_of_their_own(spark):
    rows = [("a", None, "x"), ("a", 3, "y"), ("a", 3, "y"), ("a", 3, "z"), (None, None, "x")]
    found = proofs_of(spark, rows)
    assert len(found) == 5 and all(r.folded == r.root for r in found.values())


def test_a_single_row_is_the_root_and_no_rows_have_none(spark):
    (only,) = proofs_of(spark, [("a", 1, "x")]).values()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert merkle_proofs(spark.createDataFrame([], "source string, id long, leaf string"), "source", "id").count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    leaves = spark.createDataFrame([("a", i, sha(str(i)), sha(str(i) + "!" * (i % 2))) for i in range(40)], "g string, i long, leaf string, seen string")
    checked = merkle_proofs(leaves, "g", "i").select("i", (fold_proof(F.col("seen"), F.col("proof")) == F.col("root")).alias("ok"))
    assert {r.i for r in checked.collect() if r.ok} == set(range(0, 40, 2))


def test_record_digest_tells_null_from_empty_and_counts_bytes(spark):
    rows = spark.createDataFrame([(1, "é", None), (2, "", "-")], "i long, a string, b string")
    found = [r[0] for r in rows.select(record_digest(F.col("i"), F.col("a"), F.col("b"))).collect()]
    assert found == [sha("1:12:é-"), sha("1:20:1:-")]


def test_documents_with_odd_rows(odd_docs):
    fields = [F.col(c) for c in ("doc_id", "source", "text")]
    found = merkle_proofs(odd_docs.withColumn("leaf", record_digest(*fields)), "source", "doc_id")
    assert set(odd_docs.columns) < set(found.columns)
    rows = found.select((fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).alias("ok")).collect()
    assert len(rows) == odd_docs.count() and all(r.ok for r in rows)
