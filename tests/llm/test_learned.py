"""Held-out accuracy of the learnt models, and main text of small pages."""

from pyspark.sql import functions as F

from plyframe.llm.language_id import document_languages, identify_language
from plyframe.llm.main_text import LEAST, extract_main_text
from plyframe.llm.quality import THRESHOLD, document_quality, score_quality


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "a")], "doc_id int, text string")
    got = identify_language(docs, {"xx": "a b a b", "yy": "c d"}).select("doc_id", "lang_pred").collect()
    assert dict(map(tuple, got)) == {1: "und", 2: "und", 3: "und", 4: "xx"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_the_quality_threshold_follows_all_labels(spark):
    rows = [(i, "word " * (i % 37) + "x|<" * (i % 11 + (i % 10 == 0)), int(i % 10 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), per_label=20)
    low = scored.agg(F.avg((F.col("score") < THRESHOLD).cast("int"))).first()[0]
    assert 0.05 < low < 0.17  # a tenth of the labels is bad, half of the sample


def test_pages_lose_furniture_and_their_hosts_template(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div>Welcome to our site</div><article>"
            "<h1>Title {0}</h1><p>First &amp; {0}<br>line<p>Second <b>part</b> {0}" + " word{0}" * 20
            + "</article><div class='ad'>buy</div><script>var a='</p>';</script><footer>end</footer>")
    rows = [(i, "http://h.example/a", page.format(i)) for i in range(LEAST)]
    rows += [(10, None, page.format(10)), (11, "x", None), (12, "http://h.example/b", ""),
             (13, "http://deep.example/", "<div>" * 3000 + "deep")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    article = "Title {0}\nFirst & {0} line\nSecond part {0}" + " word{0}" * 20
    assert all(got[i] == article.format(i) for i in range(LEAST))
    assert (got[10], got[11], got[12], got[13]) == ("Welcome to our site\n" + article.format(10), "", "", "deep")


def test_templates_of_each_layout_go_and_equal_texts_elsewhere_stay(spark):
    words = " ".join(f"word{i}" for i in range(30))
    story = ("<body class='story'><div class='top'>Latest news</div><div class='text'><h1>Story {0}</h1>"
             "<h2>Latest news</h2><p>{0} " + words + "</p></div></body>")
    goods = "<body class='goods'><div class='bar'>All goods</div><div class='text'><p>Item {0} " + words + "</p></div>"
    rows = [(i, "http://h.example/", (story if i % 2 else goods).format(i)) for i in range(40)]
    rows += [(i, "http://h.example/", goods.format("copy")) for i in range(40, 80)]
    rows[1] = (1, "http://h.example/", story.format(1).replace("Story 1", "Latest news"))
    rows = [(i, u, h if i in (1, 5) else h.replace("<h2>Latest news</h2>", "")) for i, u, h in rows]
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[0] == f"Item 0 {words}" and got[79] == f"Item copy {words}"
    assert got[1] == f"Latest news\nLatest news\n1 {words}"
    assert got[5] == f"Story 5\nLatest news\n5 {words}" and got[7] == f"Story 7\n7 {words}"
