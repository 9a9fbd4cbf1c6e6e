"""Cases that once slipped through, on rows made up for the test."""

from tapelake.llm import hosts, toxicity


def test_pages_without_a_host_are_allowed_whatever_others_like_them_did(spark):
    outcomes = spark.createDataFrame([("no address", 1)] * 80 + [("http://ok.org/", 0)] * 20, "url string, bad int")
    reputation = hosts.host_reputation(outcomes)
    assert [r["host"] for r in reputation.collect()] == ["ok.org"]
    pages = spark.createDataFrame([(None, 1), ("also none", 2), ("http://ok.org/", 3)], "url string, `page.id` int")
    judged = hosts.judge_urls(pages, reputation).collect()
    assert sorted(r["page.id"] for r in judged) == [1, 2, 3] and {r["verdict"] for r in judged} == {"allow"}


def test_long_labelled_documents_are_learnt_from(spark):
    """All examples have 10,000 words; one sentence gives the toxic ones away."""
    calm = "the cat sat on the mat. "
    docs = [(i, calm * (1600 + i) + ("you zork fool. " if i % 2 else "") + calm * 60, i) for i in range(40)]
    docs = spark.createDataFrame([*docs, docs[1], (None, None, 0), (99, "", 0)], "doc_id int, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id int, toxic int")
    model = toxicity.fit_toxic_words(docs, labels)
    new = spark.createDataFrame([(1, "you zork fool.", 5), (2, calm * 2000, 5), (3, None, 5)], "doc_id int, text string, score int")
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, model).collect()}
    assert scores[1] > 0.3 > scores[2] and scores[3] == 0
