"""The corpus pipeline: every stage on odd rows, and the whole of it."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_boilerplate_lines, drop_contaminated_documents, keep_good_documents, keep_one_of_similar

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river hills stand green fields old stone bridge over water light morning people walk slowly home market bread song winter".split()


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], SCHEMA)


ITEM = prose(20, "item")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with odd rows, labels and test items."""
    place = str(tmp_path_factory.mktemp("corpus"))
    licence = "This work may be copied by anyone who keeps this line in it."
    rows = [(i % 40, prose(80, i) + "\n" + licence) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "junk $$"), (103, prose(90, "e")), (103, prose(90, "e")), (104, prose(40, "a") + " " + ITEM), (None, prose(80, "b"))]
    table(spark, rows).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    items = [("x", ITEM), ("short", "river"), ("none", None), (None, prose(30, "c"))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def test_different_texts_under_one_id_stay(spark, folder):
    rows = [(i % 5, prose(60, i)) for i in range(40)] + [(7, prose(60, 1)), (2, prose(60, 2)), (9, None), (10, None), (9, None), (11, "")]
    kept = [(r.doc_id, r.text) for r in keep_one_of_similar(spark, table(spark, rows), folder).collect()]
    assert len(kept) == 40 + 3 and {t for _, t in kept if t} == {prose(60, i) for i in range(40)}


def test_near_copies_leave_one_document(spark, folder):
    base = prose(200, "near").split()
    copies = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(30)]
    assert keep_one_of_similar(spark, table(spark, [*copies, (99, prose(200, "far"))]), folder).count() == 2


def test_documents_with_test_items_go_and_short_items_name_nobody(spark, folder):
    rows = [(1, "a river"), (2, ITEM.upper() + "."), (3, None), (4, ""), (5, prose(50, "d")), (5, prose(50, "d"))]
    assert sorted(r.doc_id for r in drop_contaminated_documents(spark, table(spark, rows), folder).collect()) == [1, 3, 4, 5, 5]


def test_shared_lines_stay_in_one_document(spark, folder):
    line = "one long line that stands in every document of this small table"
    rows = [(i, f"own {i}\n{line}") for i in range(9)] + [(20, None), (21, "")]
    kept = {r.doc_id: (r.text, r.n_chars) for r in drop_boilerplate_lines(spark, table(spark, rows), folder).collect()}
    assert len(kept) == 11 and kept[3] == ("own 3", 5) and kept[8][0].endswith(line) and kept[20][0] == ""


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_pass_on_an_empty_table(spark, folder, stage):
    docs = table(spark, [(1, "a")]).where("false")
    assert stage(spark, docs, folder).count() == 0


def test_whole_pipeline_packs_the_documents_that_stay(spark, folder):
    good = keep_good_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert good.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") and good.where("doc_id in (100, 101, 102)").isEmpty()
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces.doc_id.dropna()) == {*range(40), 103} and pieces.doc_id.isna().any()
    assert pieces[pieces.start == 0].shape[0] == 60 + 2
    assert (pieces.groupby("sequence_id").length.sum() <= 1024).all()
