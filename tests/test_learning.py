"""Tests for model quality on held-out data and for scoring with saved models."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlake.analytics.sql import POST_KEYWORDS
from postlake.lake.merge import get_latest_posts
from postlake.learning import forecast, jobs, nsfw, suggestions, topics
from postlake.learning.common import load_model, with_words
from postlake.plans.keywords import distinct_keywords
from postlake.tables import read_table, create_small_df
from tests.helpers import (
    assert_same_rows,
    at,
    collect_dicts,
    get_executed_plan,
    make_records,
    run_sql,
    table,
    collect_sorted_tuples,
)
from tests.tangled_tables import write_tables


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def load_tokenized_posts(spark, data_dir):
    return with_words(
        get_latest_posts(read_table(spark, data_dir, "lake_posts"))
    ).select("source", "post_id", "words")


def run_job_on_rows(spark, job, folder, rows):
    folder.mkdir(exist_ok=True)
    write_tables(folder, {"lake_posts": make_records("lake_posts", rows)})
    return job(spark, str(folder))


def test_nsfw_classifier_meets_auc_threshold_on_held_out_posts(
    spark, large_dir, folder
):
    scored = jobs.nsfw_classifier(spark, large_dir, folder)
    held_out = pd.DataFrame(collect_dicts(scored.where("split = 'test'")))
    num_positives = held_out["nsfw"].sum()
    num_negatives = (~held_out["nsfw"]).sum()
    rank_sum = held_out["nsfw_probability"].rank()[held_out["nsfw"]].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.8
    assert scored.where("nsfw_probability BETWEEN 0 AND 1").count() == scored.count()

    rescored = nsfw.score(
        load_tokenized_posts(spark, large_dir),
        nsfw.get_model_table(spark, f"{folder}/nsfw_model").read(),
    )
    assert collect_sorted_tuples(rescored.drop("words")) == collect_sorted_tuples(
        scored.drop("split", "nsfw")
    )


def test_held_out_labels_do_not_leak_into_nsfw_scores(spark, tmp_path):
    def compute_scores(held_out_label):
        rows = [
            {
                "post_id": str(n),
                "text": f"comum {'raro' if n % 4 == 0 else ''}",
                "nsfw": n % 4 == 0,
            }
            for n in range(60)
        ]
        rows += [
            {
                "post_id": f"t{text}",
                "text": text,
                "nsfw": held_out_label,
                "collected_at": at(days=20),
            }
            for text in ("", "RARO!")
        ]
        return dict(
            collect_sorted_tuples(
                run_job_on_rows(
                    spark, jobs.nsfw_classifier, tmp_path / str(held_out_label), rows
                ),
                "post_id",
                "nsfw_probability",
            )
        )

    scores = compute_scores(True)
    assert scores == compute_scores(False)
    assert scores["t"] < 0.1 and scores["tRARO!"] == scores["0"] > 0.9


def test_nsfw_model_keeps_all_rare_predictive_words_in_large_vocabulary(spark):
    rare_words_sql = "transform(sequence(0, 29999), n -> 'w' || n)"
    posts = spark.range(200).selectExpr(
        "id < 3 AS nsfw", f"if(id < 3, {rare_words_sql}, array('comum')) AS words"
    )
    weights = nsfw.train(posts).where("startswith(word, 'w') AND weight > 0")
    assert weights.count() == 30_000


def test_single_class_training_set_gives_constant_score(spark, tmp_path):
    rows = [
        {"post_id": "a", "nsfw": False},
        {"post_id": "b", "nsfw": True, "collected_at": at(days=14.1)},
        {"post_id": "c"},
    ]
    scored = run_job_on_rows(spark, jobs.nsfw_classifier, tmp_path, rows)
    assert collect_sorted_tuples(scored, "split", "nsfw_probability") == [
        ("test", 0.5),
        ("train", 0.5),
        ("unlabelled", 0.5),
    ]


def test_topics_align_with_keywords(spark, large_dir, folder):
    assignments = collect_sorted_tuples(jobs.post_topics(spark, large_dir, folder))
    topic_by_post = {
        (source, post_id): topic for source, post_id, topic, _ in assignments
    }
    topic_counts_by_keyword = defaultdict(Counter)
    for source, post_id, keyword in run_sql(large_dir, f"FROM {POST_KEYWORDS}")[1]:
        if (source, post_id) in topic_by_post:
            topic_counts_by_keyword[keyword][topic_by_post[source, post_id]] += 1
    largest_topic_share = max(Counter(topic_by_post.values()).values()) / len(
        topic_by_post
    )
    concentration = fmean(
        max(counts.values()) / counts.total()
        for counts in topic_counts_by_keyword.values()
    )
    assert largest_topic_share <= 0.5 and concentration >= largest_topic_share + 0.2
    assert_same_rows(
        collect_sorted_tuples(spark.read.parquet(f"{folder}/topic_quality/*")),
        [(largest_topic_share, concentration)],
    )
    topic_descriptions = sorted({row[2:] for row in assignments})
    assert [
        (topic, len(set(words.split()))) for topic, words in topic_descriptions
    ] == [(topic, 10) for topic in range(12)]

    posts = load_tokenized_posts(spark, large_dir).where("size(words) > 0")
    assert (
        collect_sorted_tuples(
            topics.assign(posts, load_model(spark, f"{folder}/topic_model")).drop(
                "words"
            )
        )
        == assignments
    )


def test_topic_model_uses_rarest_words_in_large_vocabulary(spark):
    common_words_sql = "transform(sequence(0, 59999), n -> 'w' || n)"
    posts = spark.range(7).selectExpr(
        "id",
        f"if(id < 3, {common_words_sql}, array(if(id < 5, 'sol', 'chuva'))) AS words",
    )
    assignments = topics.assign(posts, topics.train(posts, topics=3))
    assert [
        words
        for _, words in collect_sorted_tuples(assignments, "id", "topic_words")[3:]
    ] == ["sol", "sol", "chuva", "chuva"]


def test_fewer_distinct_posts_than_topics(spark, tmp_path):
    rows = [
        {"post_id": str(n), "text": text}
        for n, text in enumerate(["sol mar", "Mar, sol", "chuva", "..."])
    ]
    first, second, third = collect_sorted_tuples(
        run_job_on_rows(spark, jobs.post_topics, tmp_path, rows),
        "post_id",
        "topic",
        "topic_words",
    )
    assert first[1:] == second[1:] and first[1] != third[1] and third[2] == "chuva"


def test_forecast_beats_no_growth_baseline(spark, large_dir, folder):
    predictions = jobs.engagement_forecast(spark, large_dir, folder)
    msle_exprs = (
        f"avg(pow(log1p({column}) - log1p(actual_comments), 2))"
        for column in ("predicted_comments", "first_comments")
    )
    model_error, baseline_error = (
        predictions.where("split = 'test'").selectExpr(*msle_exprs).first()
    )
    assert model_error < baseline_error / 2
    assert all(
        0 <= prediction < math.inf
        for (prediction,) in collect_sorted_tuples(predictions, "predicted_comments")
    )

    new_post = table(
        spark, "lake_posts", [{"num_comments": 10, "created_at": at(hours=-1)}]
    )
    forecast_input = new_post.withColumn("hours_ahead", F.lit(48))
    assert (
        forecast.predict(forecast_input, load_model(spark, f"{folder}/forecast_model"))
        .first()
        .predicted_comments
        > 10
    )


@pytest.mark.parametrize("train_posts", [0, 1, 5])
def test_held_out_targets_do_not_leak_into_forecasts(spark, tmp_path, train_posts):
    def compute_forecasts(later_comments):
        rows = [
            {
                "post_id": str(n),
                "collected_at": at(hours=hours),
                "num_comments": n * hours,
            }
            for n in range(train_posts)
            for hours in (1, 2)
        ]
        rows += [
            {"post_id": "held out", "collected_at": at(days=day), "num_comments": count}
            for day, count in ((19, 4), (20, later_comments))
        ]
        predictions = run_job_on_rows(
            spark, jobs.engagement_forecast, tmp_path / str(later_comments), rows
        )
        return collect_sorted_tuples(predictions, "post_id", "predicted_comments")

    low_growth_forecasts = compute_forecasts(5)
    assert_same_rows(low_growth_forecasts, compute_forecasts(5000))
    assert train_posts or low_growth_forecasts == [("held out", 4.0)]


def test_all_model_outputs_are_in_valid_range(spark, any_data_dir):
    checks = {
        jobs.nsfw_classifier: "nsfw_probability BETWEEN 0 AND 1",
        jobs.post_topics: "topic BETWEEN 0 AND 11 AND topic_words <> ''",
        jobs.engagement_forecast: "predicted_comments BETWEEN 0 AND 1e19",
        jobs.keyword_suggestions: "similarity BETWEEN 0 AND 1",
    }
    for job, predicate in checks.items():
        assert set(
            collect_sorted_tuples(job(spark, any_data_dir).selectExpr(predicate))
        ) == {(True,)}


def test_word_sharing_keyword_context_is_suggested_first(spark):
    rng = random.Random(8)
    context_words = {
        "sport": "bola gol campo time torcida".split(),
        "food": "prato forno molho sabor cozinha".split(),
    }
    subjects = [
        ("Liga Azul", "sport"),
        ("campeonato", "sport"),
        ("Bolo", "food"),
        ("torta", "food"),
    ]
    rows = [
        {
            "text": " ".join(
                [
                    *rng.sample(context_words[category], 2),
                    subject,
                    *rng.sample(context_words[category], 2),
                ]
            )
        }
        for subject, category in subjects * 60
    ]
    posts = table(spark, "lake_posts", rows)
    keywords = create_small_df(
        spark, [("Liga Azul",), ("Bolo",), ("nunca usada",)], {"keyword": "string"}
    )
    suggested = collect_sorted_tuples(
        suggestions.suggest_keywords(posts, keywords, limit=3)
    )
    assert [(row[0], row[2], row[4]) for row in suggested if row[1] == 1] == [
        ("Bolo", "torta", 60),
        ("Liga Azul", "campeonato", 60),
    ]


def test_suggestions_use_rarest_words_and_contexts(spark):
    texts = [" ".join(f"comum{number}" for number in range(1500))] * 6 + [
        "Bolo raríssimo",
        "torta raríssimo",
    ]
    posts = table(spark, "lake_posts", [{"text": text} for text in texts])
    suggested = suggestions.suggest_keywords(
        posts, create_small_df(spark, [("Bolo",)], {"keyword": "string"})
    )
    assert collect_sorted_tuples(suggested) == [("Bolo", 1, "torta", 1.0, 1)]


def test_aggregation_parallelism_scales_with_word_keyword_pairs(spark, monkeypatch):
    rng = random.Random(5)
    terms = [f"termo{number}" for number in range(400)]
    texts = [*terms, *(" ".join(rng.choices(terms, k=6)) for _ in range(200))]
    posts = table(spark, "lake_posts", [{"text": text} for text in texts])
    keywords = create_small_df(spark, [*zip(terms[:60])], {"keyword": "string"})
    expected = collect_sorted_tuples(suggestions.suggest_keywords(posts, keywords))
    original_conf = spark.conf.getAll

    captured_scores = []
    original_top_per_key = suggestions.top_per_key
    monkeypatch.setattr(
        suggestions,
        "top_per_key",
        lambda df, *args: captured_scores.append(df) or original_top_per_key(df, *args),
    )
    monkeypatch.setattr(suggestions, "PAIRS_PER_TASK", 1000)
    assert (
        collect_sorted_tuples(suggestions.suggest_keywords(posts, keywords)) == expected
        and spark.conf.getAll == original_conf
    )
    rows_per_partition = Counter(
        collect_sorted_tuples(captured_scores[0], F.spark_partition_id())
    )
    assert (
        len(rows_per_partition) > 400 * 60 / 1000
        and max(rows_per_partition.values()) <= 1000
    )
    # No shuffle between partial and final aggregation, so no task holds partial sums for another task's keys.
    assert (
        "Exchange"
        not in get_executed_plan(captured_scores[0]).partition("partial_sum")[0]
    )


def test_held_out_keyword_recall_beats_random_baseline(spark, large_dir):
    keywords = [
        keyword
        for (keyword,) in collect_sorted_tuples(
            distinct_keywords(read_table(spark, large_dir, "keyword_lines"))
        )
    ]
    phrase_words = {
        word
        for keyword in keywords
        if not keyword.isalpha()
        for word in re.findall(r"\w+", keyword.lower())
    }
    held_out = set(
        sorted(
            {keyword.lower() for keyword in keywords if keyword.isalpha()}
            - phrase_words
        )[::3]
    )
    tracked_keywords = create_small_df(
        spark,
        [(word,) for word in keywords if word.lower() not in held_out],
        {"keyword": "string"},
    )
    posts = get_latest_posts(read_table(spark, large_dir, "lake_posts"))
    suggested = {
        word
        for (word,) in collect_sorted_tuples(
            suggestions.suggest_keywords(posts, tracked_keywords), "suggestion"
        )
    }
    baseline_recall = (
        len(suggested) / with_words(posts).select(F.explode("words")).distinct().count()
    )
    assert len(held_out & suggested) / len(held_out) > 5 * baseline_recall
