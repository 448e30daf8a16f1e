"""LLM data operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables listed in :data:`TABLES`. Tokenizer files are loaded from the directory
in the ``TOKENIZER_DIR`` environment variable. The ``*_SQL`` constants are DuckDB reference queries for the
output columns that do not depend on a model; the tests compare them with the Spark results.
"""

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from threadmill.llm.chat import render_chats, repair_roles
from threadmill.llm.decontamination import find_contamination
from threadmill.llm.filter_audit import audit_filters
from threadmill.llm.importance import rank_by_importance
from threadmill.llm.jaccard_join import cluster_documents
from threadmill.llm.lattice import read_piece_scores
from threadmill.llm.licenses import scan_licenses
from threadmill.llm.line_cleaning import clean_lines
from threadmill.llm.lm_scoring import score_documents
from threadmill.llm.mixing import MixRule, plan_mix
from threadmill.llm.quality_classifier import (
    NeighbourModel,
    fit_neighbours,
    score_quality,
)
from threadmill.llm.samples import assign_fold
from threadmill.llm.shingles import Similarity
from threadmill.llm.token_files import BY_ID, read_token_files, write_token_files
from threadmill.llm.toxicity import fit_toxicity, score_toxicity
from threadmill.llm.words import ALPHANUMERIC, NON_WHITESPACE
from threadmill.operators.scaling import ensure_parallelism
from threadmill.sources.folders import scratch_folder

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECES = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY, MIN_TOXICITY = 0.7, 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the Parquet tables in :data:`TABLES`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return a weight for each of the sorted sources by cycling through :data:`SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a pretrained tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_to_files(
    docs: DataFrame, output_dir: str, order: str = BY_ID
) -> DataFrame:
    """Write ``docs`` as token files, then read back each document's position and checksum."""
    write_token_files(
        docs, output_dir, get_tokenizer_path(TOKENIZER), END_ID, order=order
    )
    return read_token_files(docs.sparkSession, output_dir, with_ids=False)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    return (
        table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label).alias("label"))
    )


def _is_quality_holdout() -> Column:
    return assign_fold(4) == 2


def fit_quality_model(docs: DataFrame, data_dir: str) -> NeighbourModel:
    """Fit the quality classifier on the labelled ``docs``, excluding a 25% holdout set."""
    return fit_neighbours(
        docs,
        _load_training_labels(
            docs.sparkSession, data_dir, "quality", _is_quality_holdout()
        ),
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _words_sql(pattern: str) -> str:
    lowercase_sql = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files and read back each one's offset, length and checksum."""
    return tokenize_to_files(table(spark, data_dir, "documents"), scratch_folder(spark))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document. The baseline columns count only exact phrase matches."""
    scanned = scan_licenses(table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.expr("filter(matches, found -> found.exact)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) as n_base",
        "bigint(array_min(base.start)) as first_word",
        "bigint(array_max(base.start)) as last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') as base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') as labels",
        "coalesce(array_max(matches.score), 0d) as score",
    )


LICENSE_REPORT_SQL = f"""
WITH texts AS (SELECT doc_id, {_words_sql(ALPHANUMERIC)} AS words FROM documents),
phrases(label, phrase) AS (
    VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
           ('reserved', ['all', 'rights', 'reserved'])
),
places AS (
    SELECT doc_id, label, start FROM texts, phrases, unnest(range(len(words))) AS starts(start)
    WHERE list_has_all(words, phrase) AND words[start + 1 : start + len(phrase)] = phrase
)
SELECT doc_id, len(any_value(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    texts = ensure_parallelism(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(texts, table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


CONTAMINATION_REPORT_SQL = f"""
WITH texts AS (SELECT doc_id, {_words_sql(ALPHANUMERIC)} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_words_sql(ALPHANUMERIC)} AS words, least(len(words), 10) AS size
          FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[i + 1 : i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, size, unnest(range(len(words))) AS start,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words))]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (size, phrase))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a corpus-sized data mix takes from each document to meet the per-source targets."""
    mix = plan_mix(
        table(spark, data_dir, "documents"),
        source_weights,
        MixRule(whole_documents=False),
    )
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


MIX_REPORT_SQL = f"""
SELECT doc_id, len({_words_sql(NON_WHITESPACE)}) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, and score every document."""
    texts = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = assign_fold(5) == 0
    model = fit_toxicity(
        texts, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(
        score_toxicity(ensure_parallelism(texts), model), held_out, MIN_TOXICITY
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and return its ChatML text along with repair statistics."""
    repaired = repair_roles(table(spark, data_dir, "conversations"))
    return render_chats(repaired).drop("messages")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 25% of the labels held out, and score every document."""
    texts = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        ensure_parallelism(texts), fit_quality_model(texts, data_dir)
    )
    return _select_predictions(scored, _is_quality_holdout(), MIN_QUALITY)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's line-cleaning metrics and whether it passes the filters."""
    texts = ensure_parallelism(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return clean_lines(texts).drop("text", "clean_text")


CLEANING_REPORT_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{NON_WHITESPACE}') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{NON_WHITESPACE}')] AS lines
    FROM documents
),
triples AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest([words[i + 1 : i + 3] FOR i IN range(len(words) - 2)]) AS triple
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the lattice and word-count models, with a 10% holdout."""
    piece_scores = read_piece_scores(get_tokenizer_path(PIECES))
    scored = score_documents(
        table(spark, data_dir, "documents"), piece_scores, assign_fold(10) != 0
    )
    return scored.selectExpr(
        "doc_id", "not training as held_out", "* except (doc_id, training)"
    )


# DuckDB has no CRC-32 function, so compute it bit by bit from the digits of the id.
LIKELIHOOD_SCORES_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_words_sql(NON_WHITESPACE)} AS words,
           flatten([[(ascii(digit) >> i) & 1 FOR i IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]) AS bits,
           list_reduce(bits, lambda crc, b: xor(crc >> 1, 3988292384 * xor(crc & 1, b)), 4294967295) AS inverse
    FROM documents
),
tokens AS (
    SELECT doc_id, xor(inverse, 4294967295) % 10 = 0 AS held_out, unnest(list_append(words, '')) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return cluster_documents(
        table(spark, data_dir, "documents"), Similarity(shingle_words=4, percent=85)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(greatest(len(words) - 3, sign(len(words))))]
    ) AS shingles
    FROM (SELECT doc_id, {_words_sql(NON_WHITESPACE)} AS words FROM documents)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark and its rank in a 5% weighted sample."""
    ranked = rank_by_importance(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


IMPORTANCE_RANKS_SQL = f"""
WITH texts AS (
    SELECT doc_id, false AS wanted, {_words_sql(ALPHANUMERIC)} AS words FROM documents
    UNION ALL SELECT NULL, true, {_words_sql(ALPHANUMERIC)} FROM benchmark
),
runs AS (
    SELECT doc_id, wanted,
           unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS feature
    FROM texts, range(1, 4) AS sizes(size)
),
spelled AS (
    SELECT feature, flatten([[(('0x' || pair)::INT >> i) & 1 FOR i IN range(8)]
                             FOR pair IN regexp_extract_all(hex(feature), '..')]) AS bits
    FROM (SELECT DISTINCT feature FROM runs)
),
hashed AS (
    SELECT feature, xor(list_reduce(bits, lambda crc, b: xor(crc >> 1, 3988292384 * xor(crc & 1, b)), 4294967295),
                        4294967295) % 10000 AS bucket
    FROM spelled
),
features AS (FROM runs JOIN hashed USING (feature)),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(NOT wanted)::DOUBLE AS s, count_if(wanted)::DOUBLE AS t FROM features GROUP BY ALL)
),
scored AS (
    SELECT doc_id, n_words >= 20 AS eligible, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln((('0x' || sha256('42:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE)
                                         / 4294967296)))::BIGINT AS score
    FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT wanted)
    LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket) GROUP BY doc_id, n_words
)
SELECT doc_id, n_features, weight, score, if(eligible AND place <= 5 * peers // 100, place, NULL) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place,
             count(*) OVER (PARTITION BY eligible) AS peers
      FROM scored)
"""


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(get_tokenizer_path(BYTE_RANKS))
    texts = ensure_parallelism(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return decode_ids(
        encode_texts(texts, vocabulary, packed=True), vocabulary
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 as n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept, removed and lost documents by source and step for all 120 permutations of the five filters."""
    return audit_filters(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE orders(letters) AS (
    SELECT []::VARCHAR[]
    UNION ALL SELECT list_append(letters, letter) FROM orders, unnest(split('ABCDE', '')) AS filters(letter)
    WHERE letter NOT IN letters
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '{NON_WHITESPACE}') AS words
    FROM documents
),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           [letter FOR letter IN [
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
               if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
           ] IF letter <> ''] AS failed
    FROM texts
),
steps AS (
    SELECT *, letters[step] AS letter, letter IN failed AS fails, list_has_any(letters[:step - 1], failed) AS fell
    FROM judged, orders, range(1, 6) AS numbers(step) WHERE len(letters) = 5
)
SELECT part, array_to_string(letters, '') AS filter_order, step::INT AS step,
       count(*) FILTER (NOT fails AND NOT fell) AS kept, count(*) FILTER (fails AND NOT fell) AS removed,
       count(*) FILTER (fails AND fell) AS redundant, count(*) FILTER (failed = [letter]) AS unique_fails,
       count(*) FILTER (fails AND NOT fell AND good) AS good_lost,
       count(*) FILTER (fails AND NOT fell AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps GROUP BY part, letters, step, letter
"""
