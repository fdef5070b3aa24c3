import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tickloom.llm import quality_classifier, queries


def test_held_out_accuracy(spark, data_root):
    docs, labels = (
        queries.read(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored_df = (
        queries.score_document_quality(docs, labels.filter(~queries.held_out()))
        .join(labels, "doc_id")
        .filter(queries.held_out())
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_priors_track_large_sites_and_shrink_sparse_sites(spark):
    sites = [(f"good{n}", "/", 60, 0.95) for n in range(8)] + [
        ("spam", "a", 60, 0.05),
        ("spam", "b", 60, 0.05),
    ]
    sites += [
        ("good0", "forum", 60, 0.1),
        ("tiny", "/", 2, 0.05),
        ("spam", "new", 1, 0.5),
        ("unseen", "/", 1, 0.5),
    ]
    rows = [
        (n, host, path, score) for host, path, size, score in sites for n in range(size)
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, host string, path string, text_score double"
    )
    priors = {
        (row.host, row.path): row.path_prior
        for row in quality_classifier.with_site_priors(scored_df).collect()
    }
    global_mean = sum(row[3] for row in rows) / len(rows)
    assert priors["unseen", "/"] == pytest.approx(global_mean)
    assert (
        priors["spam", "a"] < 0.1
        and priors["spam", "new"] < 0.1
        and priors["good0", "forum"] < 0.15
    )
    assert 0.3 < priors["tiny", "/"] < global_mean < 0.9 < priors["good1", "/"]


def test_priors_match_leave_one_out_reference(spark):
    rng = random.Random(5)
    sites = [(rng.randrange(9), rng.randrange(3)) for _ in range(400)]
    rows = [
        (n, f"h{h}", f"p{p}", float(rng.random() < (h + 4 * p + 1) / 18))
        for n, (h, p) in enumerate(sites)
    ]

    def estimate_prior_strength(prior_fn, depth):
        groups = defaultdict(list)
        for row in rows:
            groups[row[1 : 1 + depth], prior_fn(row)].append(row[3])
        group_stats = [
            (len(scores), sum(scores), prior)
            for (_, prior), scores in groups.items()
            if len(scores) > 1
        ]
        overdispersion = sum(
            ((positives - n * p) ** 2 / (n * p * (1 - p)) - 1) / n
            for n, positives, p in group_stats
        )
        return sum((n - 1) / n for n, _, _ in group_stats) / overdispersion - 1

    def smoothed_mean(peers, prior, weight):
        return (sum(peer[3] for peer in peers) + weight * prior) / (len(peers) + weight)

    def host_prior(row):
        return smoothed_mean(
            [other for other in rows if other[1] == row[1] and other[2] != row[2]],
            global_mean,
            host_strength,
        )

    global_mean = sum(row[3] for row in rows) / len(rows)
    host_strength = estimate_prior_strength(lambda row: global_mean, 1)
    path_strength = estimate_prior_strength(host_prior, 2)
    scored_df = spark.createDataFrame(
        rows, "doc_id long, host string, path string, text_score double"
    )
    for actual in quality_classifier.with_site_priors(scored_df).collect():
        row = rows[actual.doc_id]
        path_peers = [
            other for other in rows if other[1:3] == row[1:3] and other is not row
        ]
        expected = host_prior(row), smoothed_mean(
            path_peers, host_prior(row), path_strength
        )
        assert (actual.host_prior, actual.path_prior) == pytest.approx(expected)


def test_page_scores_ignore_markup_and_use_site_from_url(spark, tmp_path):
    texts = [
        corpus.generate_text(n, 150).replace(" ", "&&& " if n % 2 else " ")
        for n in range(60)
    ]
    corpus.documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.range(60).selectExpr("id AS doc_id", "1 - id % 2 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    # Synthetic pages. The last three have null HTML, a null URL and unclosed tags, respectively.
    html_template = '<html><title>$$$</title><script>a = "</p>&&";</script><nav>###</nav><!-- % --><p><b>{}</p></html>'
    bodies = [
        html_template.format(text.replace("&", "&amp;").replace("\n", "<br><p>"))
        for text in texts
    ]
    pages = [
        (n, f"https://WWW.site{n % 2}.example/part{n % 3}/{n}?a=1", body)
        for n, body in enumerate(bodies)
    ]
    pages += [
        (60, "http://other.example", None),
        (61, None, bodies[0]),
        (62, "no url", "<script>" * 50_000),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    page_scores = (
        queries.page_quality_scores(spark, str(tmp_path)).orderBy("page_id").collect()
    )
    doc_scores = (
        queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.text_score for row in page_scores[:60]] == pytest.approx(
        [row.text_score for row in doc_scores]
    )
    assert [row.kept for row in page_scores] == [True, False] * 30 + [
        False,
        True,
        False,
    ]
    assert (page_scores[5].host, page_scores[5].path) == (
        "site1.example",
        "part2",
    ) and page_scores[5].path_prior < 0.1


def test_site_prior_adjusts_score_of_ambiguous_text(spark):
    def generate_low_quality_text(seed):
        return corpus.generate_text(seed, 100).replace(" ", "$$$ ")

    rows = [
        (
            n,
            generate_low_quality_text(n) if n % 4 < 2 else corpus.generate_text(n, 100),
            f"http://www.Site{n % 4}.example/a/{n}",
        )
        for n in range(120)
    ]
    rows += [
        (200 + n % 4, text, f"https://site{n}.example/a/b")
        for n in (0, 2)
        for text in ["unclear"]
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string")
    labels = docs.filter("doc_id < 120").selectExpr(
        "doc_id", "int(doc_id % 4 > 1) AS quality"
    )
    model = quality_classifier.train(docs, labels, max_rows=60)
    scored_df = quality_classifier.score(
        docs, model, *quality_classifier.parse_host_and_path("url")
    )
    bad_site_doc, good_site_doc = (
        scored_df.filter("doc_id >= 200").orderBy("doc_id").collect()
    )
    assert (bad_site_doc.host, bad_site_doc.path, bad_site_doc.text_score) == (
        "site0.example",
        "a",
        good_site_doc.text_score,
    )
    assert bad_site_doc.score < bad_site_doc.text_score < good_site_doc.score


@pytest.mark.parametrize(
    "labelled",
    [[], [(3, 1), (3, 1), (4, None), (None, 0), (9, 0), (6, 1), (7, 1), (999, 0)]],
)
def test_handles_edge_case_rows_and_labels(spark, labelled):
    rows = corpus.awkward()
    labels = spark.createDataFrame(labelled, "doc_id long, quality int")
    scored_rows = queries.score_document_quality(
        corpus.documents(spark, rows), labels
    ).collect()
    assert corpus.sorted_rows(
        (row.doc_id,) for row in scored_rows
    ) == corpus.sorted_rows(row[:1] for row in rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.kept for row in scored_rows if row.doc_id in (-2, -1, 0)] == [False] * 3


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.score_document_quality(
            corpus.documents(spark, []),
            spark.createDataFrame([], "doc_id long, quality int"),
        ).collect()
        == []
    )
