"""The pipeline as a whole, on documents made up for the test."""

import random
from functools import partial

import corpus_pipeline
from marquee.llm.texts import documents


def test_each_stage_removes_what_it_should(spark, tmp_path):
    draw = random.Random(4)
    stems = ["".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 3))) for _ in range(3000)]
    prose = partial(lambda n: " ".join(draw.choice(stems) for _ in range(n)))
    question, passage, base = prose(20), prose(70), prose(150)
    texts = {n: prose(draw.randint(80, 160)) for n in range(60)}
    texts |= {100 + n: " | ".join(prose(90).split()) for n in range(12)}  # corrupted on purpose
    texts |= {200: base, 201: base, 202: base + " end", 210: f"{prose(70)} {question} {prose(70)}"}
    texts |= {220: f"{prose(80)} {passage} {prose(80)}", 221: f"{prose(80)} {passage} {prose(80)}", 230: None, 231: "", 232: "too short"}
    rows = [(n, text, "en", "web", len(text or "")) for n, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(n, int(n < 100)) for n in [*range(40), *range(100, 112)]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, question), (2, texts[0].split()[3])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = [n for n in range(60) if n in kept]
    assert len(clean) >= 57 and set(kept) - set(clean) - {200, 201, 202} == {220, 221} and len({200, 201, 202} & set(kept)) == 1
    # Only the passage that both documents hold is gone, and the one-word item costs no document.
    assert all(passage not in kept[n].text and len(kept[n].text) > 600 for n in (220, 221))
    assert all(kept[n].text == texts[n] and kept[n].n_tokens == len(kept[n].ids) for n in clean)

    docs = documents(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name
