"""Tests for stop words, word counts and the sentiment model. All review comments are synthetic."""

from collections import Counter

import pytest

from stallwise import Marketplace
from stallwise.functions.scores import REVIEW_CLASSES
from stallwise.operators import sentiment, words
from stallwise.operators.relational import create_label_table, create_small_table
from stallwise.plans import reviews
from stallwise.plans.sql import load_query
from stallwise.schemas import REVIEW_MESSAGE
from tests.comparing import assert_matches_sql, assert_rows, rows_of
from tests.made_up import make_marketplace, write_rows


def make_review(score, message, day="2018-01-01"):
    return {
        "review_score": score,
        REVIEW_MESSAGE: message,
        "review_creation_date": f"{day} 00:00:00",
    }


@pytest.mark.parametrize("max_inline", [0, 100])
def test_inline_and_join_based_stop_word_removal_match(spark, max_inline):
    token_lists = [["o", "z", "a", "z"], ["o", "z", "a", "z"], ["o"], [], None]
    df = create_small_table(
        spark, [(tokens,) for tokens in token_lists], "tokens array<string>"
    )
    filtered = words.remove_stop_words(
        df, "tokens", create_label_table(spark, "word", ["o", "e"]), max_inline
    )
    assert_rows(
        filtered, [(["z", "a", "z"],), (["z", "a", "z"],), ([],), ([],), (None,)]
    )


def test_default_stop_words_are_portuguese(spark):
    market = make_marketplace(
        spark, order_reviews=[make_review("5", "Não gostei da caixa")]
    )
    tokenized = words.tokenize_reviews(market.reviews)
    assert_rows(tokenized.select("tokens"), [(["gostei", "caixa"],)])


def test_word_counts_exclude_unselected_scores_and_placeholder_comments(spark):
    scored_comments = [
        ("5.0", "Bom, bom"),
        ("3", "bom"),
        ("4.5", "bom"),
        ("1", "No Comment"),
        ("1", "No Comment."),
    ]
    market = make_marketplace(
        spark, order_reviews=[make_review(*pair) for pair in scored_comments]
    )
    counts = words.word_counts_by_score(market.reviews, market.stop_words)
    assert_rows(counts, [(5, "bom", 2, 1), (1, "comment", 1, 1), (1, "no", 1, 2)])
    assert_rows(
        words.count_words(market.reviews, market.stop_words, [3]), [(3, "bom", 1)]
    )


def test_sentiment_beats_majority_class_baseline_on_held_out_reviews(
    spark, supplied_dir, tmp_path
):
    classified = reviews.review_sentiment(spark, supplied_dir, str(tmp_path))
    held_out = rows_of(classified.filter("is_held_out AND review_class IS NOT NULL"))
    majority_count = max(Counter(row[2] for row in held_out).values())
    correct_count = sum(label == predicted for _, _, label, _, predicted in held_out)
    assert len(held_out) >= 300
    assert (correct_count - majority_count) / len(held_out) >= 0.08

    market = Marketplace.from_folder(spark, supplied_dir)
    model = reviews.load_sentiment_model(spark, str(tmp_path))
    reclassified = sentiment.predict_sentiment(
        model, words.tokenize_reviews(market.reviews, market.stop_words)
    )
    assert_rows(
        *(
            df.select("review_id", "predicted_class")
            for df in (reclassified, classified)
        )
    )


def test_every_review_with_comment_is_classified(spark, awkward_dir):
    classified = reviews.review_sentiment(spark, awkward_dir)
    assert {row[-1] for row in rows_of(classified)} <= set(REVIEW_CLASSES)
    assert_matches_sql(
        classified.drop("predicted_class"), load_query("labelled_reviews"), awkward_dir
    )


def test_training_excludes_held_out_and_unscored_reviews(spark):
    review_rows = [make_review("5", "lindo"), make_review("1", "quebrado")] * 5
    review_rows += [
        make_review("1", "lindo", "2019-03-01"),
        make_review(None, "LINDO!"),
    ] * 50
    market = make_marketplace(spark, order_reviews=review_rows)
    labelled = sentiment.label_reviews(
        words.tokenize_reviews(market.reviews, market.stop_words)
    )
    predicted = sentiment.predict_sentiment(sentiment.fit_sentiment(labelled), labelled)
    assert_rows(
        predicted.select(REVIEW_MESSAGE, "predicted_class").distinct(),
        [("lindo", "Excelente!"), ("LINDO!", "Excelente!"), ("quebrado", "Mala")],
    )


def test_word_seen_once_can_determine_predicted_class(spark):
    review_rows = [make_review("5", "caixa"), make_review("1", "caixa")] * 4
    market = make_marketplace(
        spark,
        order_reviews=[
            *review_rows,
            make_review("5", "lindo"),
            make_review("1", "mofado"),
        ],
    )
    labelled = sentiment.label_reviews(words.tokenize_reviews(market.reviews))
    predicted = sentiment.predict_sentiment(sentiment.fit_sentiment(labelled), labelled)
    assert_rows(
        predicted.select(REVIEW_MESSAGE, "predicted_class").distinct(),
        [("caixa", "Excelente!"), ("lindo", "Excelente!"), ("mofado", "Mala")],
    )


def test_vocabulary_includes_every_word(spark, data_dir):
    counts = reviews.review_vocabulary(spark, data_dir).drop("is_stop_word")
    assert_matches_sql(counts, load_query("vocabulary_counts"), data_dir)


def test_word_jobs_fall_back_to_default_stop_words(spark, tmp_path):
    stop_words = "a o e de da do em no um que com para muito não".split()
    content_words = "produto entrega bom ruim ótimo recomendo 10".split()
    row = ("r", "o", "5", None, " ".join(stop_words + content_words), None)
    write_rows(tmp_path / "order_reviews.parquet", "order_reviews", [row])
    assert_rows(
        reviews.tokenize_reviews(spark, str(tmp_path)).select("tokens"),
        [(content_words,)],
    )
    assert_rows(
        reviews.review_vocabulary(spark, str(tmp_path)),
        [(word, 1, 1, word in stop_words) for word in stop_words + content_words],
    )
