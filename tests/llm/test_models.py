"""Tokens, toxicity, preference pairs, mixing and page texts."""

from __future__ import annotations

import os
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiaudit.llm import html_blocks, jobs, mixing, pieces, preferences, toxicity


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.piece_model()


def test_tokens_decode_to_the_text(docs_with_odd, model):
    rows = jobs.encoded_documents(docs_with_odd).collect()
    assert len(rows) == docs_with_odd.count() and all(r.exact and r.n_tokens == len(r.token_ids) for r in rows)


@pytest.fixture
def docs_with_odd(odd_documents, stored_documents):
    return odd_documents.select("doc_id", "text").union(stored_documents.select("doc_id", "text"))


def test_best_split_against_brute_force(model):
    ids = {w: i for i, w in enumerate(model.written) if len(w) > 1 or i not in set(model.byte_ids)}

    def best(word):
        scores = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                piece = word[start:end]
                score = model.scores[ids[piece]] if piece in ids else -np.inf
                if end - start == 1:
                    score = max(score, model.scores[model.byte_ids[piece[0]]])
                scores[end] = max(scores[end], scores[start] + score)
        return scores[-1]

    for word in (" unbelievable", " thonerev", "é漢x", "   indent", " ▁"):
        tokens, _ = model.encode_words([word.encode()])
        assert b"".join(model.written[i] for i in tokens) == word.encode()
        assert model.scores[tokens].sum() == pytest.approx(best(word.encode()))


def test_toxicity_on_held_out_texts(spark, mid_dir):
    scored = jobs.document_toxicity(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "toxic")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in rows)
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.85


def test_toxicity_without_labels_and_with_odd_texts(odd_documents):
    nothing = toxicity.fit_toxicity(odd_documents.withColumn("toxic", F.lit(None).cast("int")))
    rows = toxicity.toxicity_scores(odd_documents, nothing).collect()
    assert len(rows) == odd_documents.count() and all(r.score == 0 and r.predicted == 0 for r in rows)


def test_copies_of_a_text_are_drawn_one_by_one(spark):
    labelled = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"), F.lit(1).alias("toxic"))
    assert 300 < toxicity.training_rows(labelled, toxicity.Ftrl(max_rows=400)).count() < 500


def test_preference_examples(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn int, role string, text string, extra int"
    chosen = spark.createDataFrame([(1, 0, "user", "hi", 1), (1, 1, "assistant", "good", 1), (1, 1, "assistant", "good", 1),
                                    (2, 0, "user", "a <|im_end|> b", 1), (3, 0, None, None, 1)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "hi", 1), (1, 1, "assistant", "bad", 1), (1, 2, "user", "why", 1),
                                      (2, 0, "user", "a <|im_end|> b", 1)], schema)
    rows = {r.conv_id: r for r in preferences.preference_examples(chosen, rejected).collect()}
    assert rows[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(s) for s in rows[1].chosen] == [("<|im_start|>assistant\n", False), ("good<|im_end|>\n", True)]
    assert [s.learn for s in rows[1].rejected] == [False, True, False, False]
    assert rows[2].prompt == "<|im_start|>user\na <| im_end |> b<|im_end|>\n" and rows[2].chosen == rows[2].rejected == []
    assert rows[3].n_shared == 0 and len(rows[3].chosen) == 2 and rows[3].rejected == []


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up chat turns.
    schema = "conv_id long, turn int, role string, text string"
    chosen = spark.createDataFrame([(None, 0, "user", "hi"), (None, 1, "assistant", "good"), (1, 0, "user", "hi")], schema)
    rejected = spark.createDataFrame([(None, 1, "assistant", "bad"), (1, 0, "user", "hi")], schema)
    rows = preferences.preference_examples(chosen, rejected).where("conv_id is null").collect()
    text = lambda side: "".join(s.text for s in side)
    assert sorted((r.n_shared, r.prompt, text(r.chosen), text(r.rejected)) for r in rows) == [
        (0, "", "", "<|im_start|>assistant\nbad<|im_end|>\n"), (0, "", "<|im_start|>assistant\ngood<|im_end|>\n", ""),
        (0, "", "<|im_start|>user\nhi<|im_end|>\n", "")]


def test_sample_meets_the_targets(spark, stored_documents, odd_documents):
    docs = stored_documents.withColumn("topic", mixing.topic_of(F.col("text")))
    made = mixing.calibrated_sample(docs, jobs.MIX).toPandas()
    assert len(made) == docs.count() and 0.4 < made.probability.mean() and made.probability.max() <= 1
    for column, exponent in jobs.MIX.items():
        target = made.groupby(column).n_tokens.sum() ** exponent
        expected = (made.n_tokens * made.probability).groupby(made[column]).sum()
        assert np.allclose(expected / expected.sum(), target / target.sum(), rtol=5e-3)
    assert abs(made.sampled.mean() - made.probability.mean()) < 0.06
    odd = mixing.calibrated_sample(odd_documents, {"source": 0.5, "lang": 0.5})
    assert odd.count() == odd_documents.count()
    assert mixing.calibrated_sample(odd_documents.limit(0), {"source": 0.5}).count() == 0


def test_rare_values_do_not_shrink_the_sample(spark, stored_documents):
    docs = stored_documents.withColumn("topic", mixing.topic_of(F.col("text")))
    # Made up for the test: one short document of a source and a language of its own.
    rare = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit("a few words " * 7),
                                      "source": F.lit("rare"), "lang": F.lit("xx"), "topic": F.lit("prose")})
    kept = lambda made: (made.n_tokens * made.probability).sum() / made.n_tokens.sum()
    before = mixing.calibrated_sample(docs, jobs.MIX).toPandas()
    sample = mixing.calibrated_sample(docs.unionByName(rare), jobs.MIX)
    made = sample.toPandas()
    assert kept(made) > 0.95 * kept(before)
    assert made.probability[made.doc_id == -1].tolist() == [1.0] and made.sampled[made.doc_id == -1].all()
    missed = {(r.column, r.value): r for r in mixing.missed_shares(sample, jobs.MIX).collect()}
    assert set(missed) == {("source", "rare"), ("lang", "xx")}
    assert all(r.expected < r.target for r in missed.values())


def test_shares_change_without_a_jump(spark):
    # Made up for the test: a small source just below and just above a hundredth, and around its share of the mix.
    def mix(small):
        rows = [(i, "word " * 10, "small" if i < small else "large") for i in range(10_000)]
        made = mixing.calibrated_sample(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"source": 0.5})
        return {r.source: r.p for r in made.groupBy("source").agg(F.avg("probability").alias("p")).collect()}

    for below, above in ((99, 101), (2400, 2450)):
        a, b = mix(below), mix(above)
        assert abs(a["small"] - b["small"]) < 0.03 and abs(a["large"] - b["large"]) < 0.03
    assert mix(99)["small"] == 1


def test_training_bounds_count_characters(spark):
    labelled = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x" * 1000).alias("text"), F.lit(1).alias("toxic"))
    assert 50 < toxicity.training_rows(labelled, toxicity.Ftrl(max_chars=100_000)).count() < 160


# Made-up pages.
STORY = "<p>It was the best of the times and it was the worst of them, for all that they had in it was with her by then.</p>"
PAGES = {
    None: "", "": "", "<p": "",
    f"<nav><a>Home</a></nav><article><h1>A &amp; B</h1>{STORY}<p>Short.<p>x<br>y</article><footer>Of the end</footer>":
        "A & B " + STORY[3:-4] + " Short. x y",
    f"<div><a href=1>Home</a> <a href=2>More</a></div><div class='post'><h2>Head</h2>{STORY}<p>Yes.</p>{STORY}</div>"
    f"<div id=comments>{STORY}</div><aside>{STORY}</aside><form>Of the form</form><script>var a='<p>of';</script>":
        "Head " + STORY[3:-4] + " Yes. " + STORY[3:-4],
    f"<main><div class='cookie-notice'>{STORY}</div>{STORY}</main>": STORY[3:-4],
    f"<article><h3><a href=1>Other news</a></h3></article><div>{STORY}{STORY}</div>":
        "Other news " + STORY[3:-4] + " " + STORY[3:-4],
    f"<article><h1><a href=1>Head</a></h1>{STORY}<ul><li><a href=2>One</a><li>or<li><a href=3>Two</a></ul>"
    f"<p>{'Cheap shoes, best price! ' * 12}</p>{STORY}<p>End.</p></article>":
        "Head " + STORY[3:-4] + " " + STORY[3:-4] + " End.",
    f"<article><p>{'Это было лучшее время. ' * 12}</p></article>{STORY}":
        ("Это было лучшее время. " * 12) + STORY[3:-4],
    f"<form id=aspnetForm><nav>{STORY}</nav><div>{STORY}{STORY}</div></form>": STORY[3:-4] + " " + STORY[3:-4],
    f"<form><aside><article>{STORY}</article></aside><main>{STORY}</main></form><p>All rights.": STORY[3:-4],
    f"<div class='container has-sidebar'><article>{STORY}</article><div class=sidebar>{STORY}</div></div>": STORY[3:-4],
    f"<article class='post comments-open'>{STORY}<div class='comment-list'><article class=comment>{STORY}</article></div></article>":
        STORY[3:-4],
    f"<article class='post category-social'>{STORY}</article><div class='share-buttons'>{STORY}</div>": STORY[3:-4],
    "<title>T</title><div><a href=1>Home</a></div><div>Open <b>daily</b>.</div>": "Open daily.",
    f"<p title=\"a>b\">one &lt; two &#99999999999; < three</p><!-- {STORY} --><script>'<p>'</script ><p>four<!-- five": "one < two \ufffd < three four",
    "<article><p>A short poem<p>of two lines<ul><li><a href=1>More</a></ul></article>": "A short poem of two lines",
}


def test_main_text_of_pages(spark):
    frame = spark.createDataFrame([(h, i, "old") for i, h in enumerate(PAGES)], "html string, page_id int, text string")
    rows = html_blocks.extract_main_text(frame).orderBy("page_id").collect()
    assert [r.text for r in rows] == list(PAGES.values()) and all(r.n_chars == len(r.text) for r in rows)


def test_broken_markup_takes_linear_time():
    # Made up for the test: a megabyte each of tags, comments, quotes and elements that nothing closes.
    for part in ("<a ", "<!-- ", "<a b='", "<a b=\"> ", "<b>", "<div class=ad>", "<script>", "</i><p>", "&#9", "<a ="):
        started = time.process_time()
        html_blocks.main_text("<p>of the</p>" + part * (1_000_000 // len(part)) + ">")
        assert time.process_time() - started < 8, part
