"""Jobs for notes that arrive after a fit: topics from the saved model, and its refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_tokens
from ..operators import vectors
from ..operators.em import EMModel, lda_em, term_estimates, to_cells
from ..operators.inference import topic_mixtures
from ..session import fresh_dir
from .corpus import bag_of_words, notes, stopword_list
from .em_jobs import SEED, TERMS_PER_TOPIC, em_top_terms, note_em_model
from .file_jobs import raw_notes


def save_note_model(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Fit the EM model over the notes and save it; returns its folder."""
    folder = path or fresh_dir(spark, "em-model")
    note_em_model(spark, data_dir)[0].save(folder)
    return folder


def exported_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text`` of the exported notes; a text delivered again under its id counts once."""
    return raw_notes(spark, data_dir).select(F.col("row_id").alias("doc_id"), "text").distinct()


def new_note_topics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """``doc_id, topic, weight``: topics of exported notes under the saved model.

    The model is loaded in a new session and not changed. Without ``model_path``
    one is fitted over the notes table and saved first. Terms that the model
    lacks are ignored; notes without any other have no rows.
    """
    path = model_path or save_note_model(spark, data_dir)
    fresh = spark.newSession()
    model = EMModel.load(fresh, path)
    tokens = exported_texts(fresh, data_dir).select(
        "doc_id", clean_tokens("text", stopword_list(fresh, data_dir)).alias("tokens"))
    counts = vectors.count_vectors(tokens, model.vocab, size_hint=model.params.vocab_size)
    return topic_mixtures(counts, model)


def refreshed_model(saved: EMModel, docs: DataFrame, stopwords: list[str]) -> EMModel:
    """Fit ``docs`` (``doc_id, text``) again, starting from the topics of a saved model.

    The vocabulary is built anew. Its terms take the saved model's estimates,
    matched by the word itself; a term that the model lacks starts from the prior
    alone, and one that left the vocabulary still counts in its topics' totals.
    """
    k, updates = saved.params.k, saved.params.max_iter
    bow = bag_of_words(docs, stopwords)
    old = to_cells(saved.terms, "term_id", k)
    known = saved.vocab.select("term", "term_id").join(old, "term_id").select("term", "n")
    matched = bow.vocab.join(known, "term", "left").select(
        "term_id", F.coalesce("n", F.array(*[F.lit(0.0)] * k)).alias("n"))
    params = saved.params.with_vocabulary(bow.vocab_size)
    return lda_em(bow.counts(), bow.vocab, k=k, max_iter=updates, alpha=params.alpha,
                  eta=params.eta, seed=SEED, vocab_size=bow.vocab_size,
                  start=term_estimates(matched, params, totals=old))


def refresh_topic_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Refit the saved model over old and newly exported notes and save the result.

    Returns ``topic, rank, term, weight, old_weight``: the ten heaviest terms of each
    topic after the refit, with the saved model's weight in the same topic (NULL for
    terms that it lacks). An exported note whose id the notes table has already is a
    redelivery and is left out.
    """
    saved = EMModel.load(spark, model_path or save_note_model(spark, data_dir))
    known = notes(spark, data_dir, "text").select(F.col("row_id").alias("doc_id"), "text")
    added = exported_texts(spark, data_dir).join(known.select("doc_id"), "doc_id", "left_anti")
    model = refreshed_model(saved, known.unionByName(added), stopword_list(spark, data_dir))
    folder = out_path or fresh_dir(spark, "em-model")
    model.save(folder)
    top = em_top_terms(EMModel.load(spark, folder), TERMS_PER_TOPIC)
    old = saved.term_weights().join(F.broadcast(saved.vocab.select("term_id", "term")), "term_id").select(
        "topic", "term", F.col("weight").alias("old_weight"))
    return top.join(old, ["topic", "term"], "left").select(
        "topic", "rank", "term", "weight", "old_weight")
