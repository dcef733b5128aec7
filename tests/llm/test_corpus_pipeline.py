"""The stages of the corpus pipeline, one after another, on texts made up for the test."""

import random

import corpus_pipeline
from contactflow.llm.common import staged
from tests.llm.test_decontamination import made_up_words


def test_each_stage_drops_what_it_should(documents, spark, workdir):
    rng = random.Random(21)
    text = lambda words: " ".join(made_up_words(rng, words))
    clean = [(i, text(120)) for i in range(300)]
    copied, similar, item = text(120), made_up_words(rng, 200, common=0), made_up_words(rng, 30)
    rows = clean + [
        (1001, copied), (1000, copied), (1002, copied.replace(" ", "\n")),
        (2000, " ".join(similar)), (2001, " ".join([*similar[:100], "changed", *similar[101:]])),
        (3000, " ".join([*made_up_words(rng, 60), *item, *made_up_words(rng, 60)])),
        (4000, None), (4001, "")]
    documents(rows).write.parquet(f"{workdir}/documents.parquet")
    # The second item is a single frequent word, which is no sign of a benchmark.
    spark.createDataFrame([(0, " ".join(item)), (1, "the")], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs, kept = documents(rows), {}
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = staged(stage(spark, docs, workdir), "stage")
        kept[name] = {row.doc_id for row in docs.select("doc_id").distinct().collect()}
    ids = {i for i, _ in clean}
    assert kept["exact copies"] == ids | {1000, 2000, 2001, 3000, 4000}
    assert kept["near copies"] == ids | {1000, 2000, 3000, 4000}
    assert kept["benchmark passages"] == ids | {1000, 2000, 4000}
    assert kept["packing"] == kept["benchmark passages"]
