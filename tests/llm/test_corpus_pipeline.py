"""The pipeline stages on made-up documents with planted cases."""

import corpus_pipeline as cp


def test_stages_take_effect(spark, rng, prose, tmp_path):
    passage, item = prose(90), prose(40)
    rows = [(i, prose(rng.randint(30, 90))) for i in range(200)]
    rows += [(300 + i, " ".join(w.upper() + "!!" for w in prose(60).split())) for i in range(60)]
    near = prose(200)
    rows += [(400 + i, near + f" end{i}") for i in range(5)]
    rows += [(500, prose(30) + " " + passage + " " + prose(30)), (501, prose(40) + " " + passage + " " + prose(9)), (502, prose(50) + " " + item)]
    short = prose(51)
    rows += [(510, prose(70) + " " + short + " " + prose(60)), (511, prose(80) + " " + short + " " + prose(70))]
    rows += [(None, prose(30)), (600, None), (601, ""), (3, prose(50)), rows[7]]
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 300 <= i < 360), 0) for i, _ in rows if i is not None and i < 350], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = {}
    for number, (name, stage) in enumerate(cp.STAGES):
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        ids[number] = sorted((-1 if r.doc_id is None else r.doc_id) for r in docs.select("doc_id").collect())
        if number < len(cp.STAGES) - 1:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if number == 2:
            cut = {r.doc_id: r for r in docs.collect() if r.doc_id in (500, 501)}
            assert all(passage not in r.text and r.n_chars == len(r.text) > 100 for r in cut.values())
            assert [short in r.text for r in docs.where("doc_id in (510, 511)").collect()] == [False, False]
    clean = sorted([*range(200), 3, 400, 500, 501, 510, 511, 600, 601, -1])
    assert ids[0] == sorted([*clean, 7, 401, 402, 403, 404, 502])
    assert ids[1] == ids[2] == sorted([*clean, 502])
    assert ids[3] == ids[4] == clean
    assert all(r.decoded for r in docs.where("n_pieces > 0").collect())
