"""Predefined queries that apply each operator to all documents in a directory of tables.

Queries that train a model hold out one fold and flag it as ``held_out`` for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.decontamination import mark_contamination
from barcast.llm.expressions import text_or_empty
from barcast.llm.jaccard_join import cluster_by_similarity
from barcast.llm.language_id import CentroidIdentifier
from barcast.llm.language_model import ClassModel
from barcast.llm.line_dedup import dedup_lines
from barcast.llm.mixing import assign_cyclic_weights, plan_mix
from barcast.llm.quality_classifier import RuleEnsemble
from barcast.llm.quality_rules import apply_thresholds
from barcast.llm.sharding import assign_shards
from barcast.llm.tables import in_fold, read_table
from barcast.llm.toxicity import ToxicSpanTagger
from barcast.runtime import ensure_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 8


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble trained on two thirds of the labels."""
    docs = _read_texts(spark, sf_dir)
    held_out = in_fold(1, 3)
    model = RuleEnsemble.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = model.score(ensure_parallelism(docs), threshold=0.5)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, failed prose thresholds, and ``kept`` flag.

    ``base_failed`` flags either baseline failure: under 50 words, or a repeat ratio above 0.5.
    """
    base_failed = F.arrays_overlap("failed", F.lit(["n_words", "repeat_ratio"]))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_thresholds(ensure_parallelism(_read_texts(spark, sf_dir)))
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed"
    )


def class_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's log10 probability under a class bigram model fit on 6/7 of the corpus.

    ``base_score`` comes from an add-one smoothed unigram model fit on the same ``train_tokens``.
    """
    docs = ensure_parallelism(_read_texts(spark, sf_dir))
    held_out = in_fold(2, 7)
    model = ClassModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def toxic_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score toxicity and tag toxic spans with a model trained on two thirds of the labels."""
    docs = _read_texts(spark, sf_dir)
    held_out = in_fold(1, 3)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scored = ToxicSpanTagger.fit_to_documents(docs, labels).score(
        ensure_parallelism(docs), threshold=0.7
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest of an eight-shard shuffle: each document's position, size and checksum.

    ``size`` is the text's byte length plus a separator. ``law`` is ``rows`` because shards are
    balanced by row count. ``grown_shard`` is null because adding a shard would redistribute rows
    across all shards.
    """
    text_bytes = text_or_empty().cast("binary")
    return assign_shards(_read_texts(spark, sf_dir), N_SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a nearest-centroid model fit on 3/4 of the corpus.

    ``score`` is the cosine similarity, and ``rejected`` flags texts too far from every centroid.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    model = CentroidIdentifier.fit(
        ensure_parallelism(docs.filter(~held_out).select("text", "lang"))
    )
    return model.identify(ensure_parallelism(docs.select("doc_id", "text"))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("similarity").alias("score"),
        F.expr("language != nearest AS rejected"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words ``taken`` per document in a mix whose source weights cycle through 5, 2, 1."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    plan = plan_mix(
        ensure_parallelism(docs),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_copies=3,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.85."""
    clusters = cluster_by_similarity(
        ensure_parallelism(_read_texts(spark, sf_dir)), n_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are within one character edit or one word edit of an earlier line."""
    return dedup_lines(_read_texts(spark, sf_dir), max_edits=1, max_word_edits=1)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the words in each document covered by a word 10-gram shared with a benchmark item.

    ``items_sha256`` hashes the matched item ids, sorted as strings and joined by commas.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    joined_item_ids = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return mark_contamination(_read_texts(spark, sf_dir), benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
