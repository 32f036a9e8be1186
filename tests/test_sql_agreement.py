"""Queries agree with the DuckDB SQL that states what they return.

Each pair runs over the same tables: Spark through the job function,
DuckDB over the Parquet files registered as views under their names.
"""

import math
import os

import duckdb
import pytest

from notetopics.plans import em_jobs, file_jobs, main_job, note_jobs, worksheet

PAIRS = {
    "distinct_notes": (note_jobs.distinct_note_rows, note_jobs.DISTINCT_NOTES_SQL),
    "select_documents": (note_jobs.note_documents, note_jobs.NOTE_DOCUMENTS_SQL),
    "corpus_size": (note_jobs.note_corpus_size, note_jobs.CORPUS_SIZE_SQL),
    "noteevents_profile": (note_jobs.noteevents_profile, note_jobs.NOTEEVENTS_PROFILE_SQL),
    "flatten_newlines": (note_jobs.flattened_notes, note_jobs.FLATTENED_NOTES_SQL),
    "consolidate_notes": (note_jobs.consolidated_patient_notes,
                          note_jobs.CONSOLIDATED_NOTES_SQL),
    "note_corpus_rows": (note_jobs.note_corpus_rows, note_jobs.NOTE_CORPUS_ROWS_SQL),
    "note_corpus_round_trip": (note_jobs.note_corpus_round_trip,
                               note_jobs.NOTE_CORPUS_ROUND_TRIP_SQL),
    "tokenize": (note_jobs.note_tokens, note_jobs.TOKENS_SQL),
    "filter_short_tokens": (note_jobs.long_note_tokens, note_jobs.LONG_TOKENS_SQL),
    "remove_stopwords": (note_jobs.note_tokens_without_stopwords,
                         note_jobs.TOKENS_WITHOUT_STOPWORDS_SQL),
    "clean_tokens": (note_jobs.clean_note_tokens, note_jobs.CLEAN_TOKENS_SQL),
    "stopwords": (file_jobs.stopwords, file_jobs.STOPWORDS_SQL),
    "stopword_hits": (note_jobs.stopword_hits, note_jobs.STOPWORD_HITS_SQL),
    "term_frequencies": (note_jobs.note_term_frequencies, note_jobs.TERM_FREQUENCIES_SQL),
    "vocabulary": (note_jobs.note_vocabulary, note_jobs.VOCABULARY_SQL),
    "vocabulary_cutoff_ties": (note_jobs.note_vocabulary_cutoff_ties,
                               note_jobs.VOCABULARY_CUTOFF_TIES_SQL),
    "term_ids": (note_jobs.note_term_ids, note_jobs.TERM_IDS_SQL),
    "count_vectors": (note_jobs.note_count_vectors, note_jobs.COUNT_VECTORS_SQL),
    "decoded_counts": (note_jobs.note_decoded_counts, note_jobs.DECODED_COUNTS_SQL),
    "token_lengths": (note_jobs.note_token_lengths, note_jobs.TOKEN_LENGTHS_SQL),
    "notes_without_terms": (note_jobs.notes_without_terms, note_jobs.NOTES_WITHOUT_TERMS_SQL),
    "corpus_statistics": (note_jobs.note_corpus_statistics, note_jobs.CORPUS_STATISTICS_SQL),
    "category_vocabulary": (note_jobs.category_vocabulary, note_jobs.CATEGORY_VOCABULARY_SQL),
    "sparse_vectors": (note_jobs.note_sparse_vectors, note_jobs.SPARSE_VECTORS_SQL),
    "patient_count_vectors": (note_jobs.patient_count_vectors,
                              note_jobs.PATIENT_COUNT_VECTORS_SQL),
    "entity_drop_malformed": (main_job.entity_drop_malformed,
                              main_job.ENTITY_DROP_MALFORMED_SQL),
    "entity_records": (main_job.entity_records, main_job.ENTITY_RECORDS_SQL),
    "note_corpus_records": (worksheet.note_corpus_records, worksheet.NOTE_CORPUS_RECORDS_SQL),
    "note_line_ids": (worksheet.note_line_ids, worksheet.NOTE_LINE_IDS_SQL),
    "entity_quarantine": (main_job.entity_quarantine, main_job.ENTITY_QUARANTINE_SQL),
    "entity_corpus_profile": (main_job.entity_corpus_profile,
                              main_job.ENTITY_CORPUS_PROFILE_SQL),
    "note_quarantine": (worksheet.note_quarantine, worksheet.NOTE_QUARANTINE_SQL),
    "note_mini_batch_fraction": (worksheet.note_mini_batch_fraction,
                                 worksheet.NOTE_MINI_BATCH_FRACTION_SQL),
}

# EM fits are slower; they are checked on one folder, the fit itself on two.
EM_PAIRS = {
    "lda_em": (em_jobs.em_term_weights, em_jobs.EM_TERM_WEIGHTS_SQL),
    "lda_em_one_update": (em_jobs.em_one_update, em_jobs.EM_ONE_UPDATE_SQL),
    "document_topic_weights": (em_jobs.em_document_topic_weights,
                               em_jobs.EM_DOCUMENT_TOPIC_WEIGHTS_SQL),
    "top_terms_per_topic": (em_jobs.top_terms_per_topic_em, em_jobs.TOP_TERMS_PER_TOPIC_EM_SQL),
    "top_topics_per_document": (em_jobs.top_topics_per_document,
                                em_jobs.TOP_TOPICS_PER_DOCUMENT_SQL),
    "top_documents_per_topic": (em_jobs.top_documents_per_topic,
                                em_jobs.TOP_DOCUMENTS_PER_TOPIC_SQL),
    "dominant_topic_sizes": (em_jobs.dominant_topic_sizes, em_jobs.DOMINANT_TOPIC_SIZES_SQL),
    "topic_token_shares": (em_jobs.topic_token_shares, em_jobs.TOPIC_TOKEN_SHARES_SQL),
    "topic_terms_with_corpus_counts": (em_jobs.topic_terms_with_corpus_counts,
                                       em_jobs.TOPIC_TERMS_WITH_CORPUS_COUNTS_SQL),
    "category_topic_profile": (em_jobs.category_topic_profile,
                               em_jobs.CATEGORY_TOPIC_PROFILE_SQL),
    "em_log_likelihood": (em_jobs.em_log_likelihood, em_jobs.EM_LOG_LIKELIHOOD_SQL),
    "patient_topic_drift": (em_jobs.patient_topic_drift, em_jobs.PATIENT_TOPIC_DRIFT_SQL),
    "patient_topics": (em_jobs.notes_to_patient_topics, em_jobs.NOTES_TO_PATIENT_TOPICS_SQL),
}
EM_CASES = [(name, "sf0.01") for name in sorted(EM_PAIRS)] + [("lda_em", "odd")]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sql_rows(sql, data_dir):
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()),
                                     key=repr)


def _check(spark, job, sql, data_dir):
    df = job(spark, data_dir)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    columns, want = _sql_rows(sql, data_dir)
    assert df.columns == columns
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_root, name, folder):
    job, sql = PAIRS[name]
    _check(spark, job, sql, os.path.join(data_root, folder))


@pytest.mark.parametrize("name,folder", EM_CASES)
def test_em_query_matches_unrolled_sql(spark, data_root, name, folder):
    job, sql = EM_PAIRS[name]
    _check(spark, job, sql, os.path.join(data_root, folder))
