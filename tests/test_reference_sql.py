"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from modsift.plans import comment_pages, corpus_text, evaluation, features, senses, topic_reports

TABLES = [
    "scored_messages", "result_messages", "labelled_corpus", "eval_scores", "arrival_log",
    "comment_pages", "rewrite_rules", "sense_examples", "ambiguous_terms", "word_index",
]

CASES = {
    "sentiment_counts": (topic_reports.sentiment_counts, topic_reports.SENTIMENT_COUNTS_SQL),
    "dashboard_totals": (topic_reports.dashboard_totals, topic_reports.DASHBOARD_TOTALS_SQL),
    "top_offenders": (topic_reports.top_offenders, topic_reports.TOP_OFFENDERS_SQL),
    "flagged_comments": (topic_reports.flagged_comments, topic_reports.FLAGGED_COMMENTS_SQL),
    "label_sentiment": (topic_reports.label_sentiment, topic_reports.LABEL_SENTIMENT_SQL),
    "arrival_throughput": (topic_reports.arrival_throughput, topic_reports.ARRIVAL_THROUGHPUT_SQL),
    "split_sizes": (corpus_text.split_sizes, corpus_text.SPLIT_SIZES_SQL),
    "has_space": (corpus_text.has_space, corpus_text.HAS_SPACE_SQL),
    "read_labelled_corpus": (corpus_text.read_labelled_corpus, corpus_text.READ_LABELLED_CORPUS_SQL),
    "argmax_label": (evaluation.argmax_label, evaluation.ARGMAX_LABEL_SQL),
    "epoch_accuracy": (evaluation.epoch_accuracy, evaluation.EPOCH_ACCURACY_SQL),
    "epoch_macro_f1": (evaluation.epoch_macro_f1, evaluation.EPOCH_MACRO_F1_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "select_best_epoch": (evaluation.select_best_epoch, evaluation.SELECT_BEST_EPOCH_SQL),
    "sentiment_shares": (topic_reports.sentiment_shares, topic_reports.SENTIMENT_SHARES_SQL),
    "format_event_time": (topic_reports.format_event_time, topic_reports.FORMAT_EVENT_TIME_SQL),
    "dashboard_totals_from_results": (topic_reports.dashboard_totals_from_results,
                                      topic_reports.DASHBOARD_TOTALS_FROM_RESULTS_SQL),
    "has_non_letter": (corpus_text.has_non_letter, corpus_text.HAS_NON_LETTER_SQL),
    "epoch_log_loss": (evaluation.epoch_log_loss, evaluation.EPOCH_LOG_LOSS_SQL),
    "encode_labels": (features.encode_labels, features.ENCODE_LABELS_SQL),
    "merge_sense_examples": (senses.merge_sense_examples, senses.MERGE_SENSE_EXAMPLES_SQL),
    "span_mask": (senses.span_mask, senses.SPAN_MASK_SQL),
    "one_hot_term": (senses.one_hot_term, senses.ONE_HOT_TERM_SQL),
    "split_result_messages": (topic_reports.split_result_messages, topic_reports.SPLIT_RESULT_MESSAGES_SQL),
    "recent_feed": (topic_reports.recent_feed, topic_reports.RECENT_FEED_SQL),
    "relay_feed_records": (topic_reports.relay_feed_records, topic_reports.RELAY_FEED_RECORDS_SQL),
    "squeeze_spaces": (corpus_text.squeeze_spaces, corpus_text.SQUEEZE_SPACES_SQL),
    "drop_digit_tokens": (corpus_text.drop_digit_tokens, corpus_text.DROP_DIGIT_TOKENS_SQL),
    "normalize_laughter": (corpus_text.normalize_laughter, corpus_text.NORMALIZE_LAUGHTER_SQL),
    "token_length_histogram": (corpus_text.token_length_histogram, corpus_text.TOKEN_LENGTH_HISTOGRAM_SQL),
    "strip_sentence_marks": (corpus_text.strip_sentence_marks, corpus_text.STRIP_SENTENCE_MARKS_SQL),
    "strip_urls": (corpus_text.strip_urls, corpus_text.STRIP_URLS_SQL),
    "strip_tags": (corpus_text.strip_tags, corpus_text.STRIP_TAGS_SQL),
    "strip_symbols": (corpus_text.strip_symbols, corpus_text.STRIP_SYMBOLS_SQL),
    "strip_emoji": (corpus_text.strip_emoji, corpus_text.STRIP_EMOJI_SQL),
    "emoticons_to_emoji": (corpus_text.emoticons_to_emoji, corpus_text.EMOTICONS_TO_EMOJI_SQL),
    "emoji_to_words": (corpus_text.emoji_to_words, corpus_text.EMOJI_TO_WORDS_SQL),
    "expand_phrases": (corpus_text.expand_phrases, corpus_text.EXPAND_PHRASES_SQL),
    "lookup_tokens": (corpus_text.lookup_tokens, corpus_text.LOOKUP_TOKENS_SQL),
    "expand_tokens": (corpus_text.expand_tokens, corpus_text.EXPAND_TOKENS_SQL),
    "strip_emails": (corpus_text.strip_emails, corpus_text.STRIP_EMAILS_SQL),
    "has_repeated_char": (corpus_text.has_repeated_char, corpus_text.HAS_REPEATED_CHAR_SQL),
    "collapse_repeats": (corpus_text.collapse_repeats, corpus_text.COLLAPSE_REPEATS_SQL),
    "video_id_from_url": (comment_pages.video_id_from_url, comment_pages.VIDEO_ID_FROM_URL_SQL),
}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def canonical(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(base):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            connection.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield connection
    connection.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, base, con, name):
    fn, sql = CASES[name]
    df = fn(spark, base)
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
