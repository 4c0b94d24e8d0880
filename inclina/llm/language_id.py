"""Language identification that combines a text's content with metadata about its source.

A language's posterior is the product of four factors: the likelihood of the text, the odds from
the declared language, the odds from the country TLD, and the prior for the text's host. The prior
is estimated from the host's other texts and smoothed toward the domain's other hosts, which are in
turn smoothed toward the corpus. The likelihood dominates for long texts, and metadata for short ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from inclina.functions.literals import constant_array, constant_struct_array, name_at
from inclina.llm.batches import KeepColumns
from inclina.llm.intermediates import id_list, materialize
from inclina.llm.language_profiles import UNDETERMINED, LanguageProfiles
from inclina.llm.tables import DOC_ID, TEXT
from inclina.operators.joins import salted_join

# Country-code TLDs with a single dominant language, keyed by that language.
COUNTRY_TLDS = {
    "ar": "ae eg sa",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HOST = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[^.]{2}|[^.]+))$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]{2,3})\b""",
)
_BOILERPLATE = r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and the confidence threshold for accepting a prediction.

    The ``odds`` are likelihood ratios: how much more likely a declaration or TLD is to indicate a
    language when the text is in that language than when it is not. ``parent_weight`` is the
    pseudo-count, in texts, given to the parent level's prior during smoothing.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 4.0
    parent_weight: float = 5.0
    min_confidence: float = 0.5


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Add ``text``, ``declared`` and ``address`` columns from each page's ``url`` and ``html``."""
    declared = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    )
    text = regexp_replace("html", _BOILERPLATE, " ")
    return pages.withColumns(
        {TEXT: text, "declared": coalesce(*declared), "address": col("url")}
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Add ``source`` as the ``address`` and a null ``declared``, as plain documents have no markup."""
    return docs.withColumns(
        {"declared": lit(None).cast("string"), "address": col("source")}
    )


def identify_languages(
    evidence: DataFrame,
    profiles: LanguageProfiles,
    keep: KeepColumns = (DOC_ID,),
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``language``, posterior ``confidence`` and ``kept`` flag.

    ``evidence`` must have ``text``, the ``declared`` language and an ``address`` (a URL or host). A
    null or unknown declaration or TLD has no effect, and rows without an address use the corpus
    prior. Texts that are null, have no letters or match no profile get language 'und'. ``kept`` is
    false for these and for rows below ``min_confidence``. Ties are broken alphabetically by
    language. Duplicate rows are each counted and each get a result; other columns are ignored.
    """
    languages = profiles.languages
    host = lower(regexp_extract(coalesce("address", lit("")), _HOST, 1))
    passthrough_cols = [
        struct(*keep).alias("row"),
        lower("declared").alias("declared"),
        host.alias("host"),
    ]
    vote = when(col("letters") > 0, _softmax(col("log_likelihoods")))
    texts = materialize(
        profiles.likelihoods(evidence, passthrough_cols).withColumn("vote", vote)
    )
    tld_entries = [
        (tld, language)
        for language, tlds in COUNTRY_TLDS.items()
        for tld in tlds.split()
    ]
    language_by_tld = map_from_entries(
        constant_struct_array(tld_entries, "suffix string, language string")
    )
    texts = _with_priors(texts, len(languages), config.parent_weight).withColumn(
        "local",
        try_element_at(language_by_tld, regexp_extract("host", r"\.([^.]+)$", 1)),
    )

    def compute_log_score(prior: Column, index: Column) -> Column:
        def get_log_odds(column: str, odds: float) -> Column:
            return when(
                col(column) == name_at(languages, index), math.log(odds)
            ).otherwise(0)

        log_odds = get_log_odds("declared", config.declared_odds) + get_log_odds(
            "local", config.suffix_odds
        )
        return col("log_likelihoods")[index] + log(prior) + log_odds

    scored = texts.withColumn("fused", transform("prior", compute_log_score))
    scored = scored.withColumn("posterior", _softmax(col("fused")))
    confidence = when(col("letters") > 0, array_max("posterior"))
    top_language = name_at(
        languages, array_position("posterior", confidence).cast("int") - 1
    )
    predictions = scored.select(
        "row",
        coalesce(top_language, lit(UNDETERMINED)).alias("language"),
        F.round(coalesce(confidence, lit(0.0)), 9).alias("confidence"),
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= config.min_confidence
    )
    return predictions.select(
        "row.*", "language", "confidence", is_accepted.alias("kept")
    )


def filter_identified_documents(
    docs: DataFrame, profiles: LanguageProfiles, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return the accepted documents with all columns, setting ``lang`` to the predicted language.

    Only predictions that drop or relabel a row are joined back. Each row is classified on its own
    text, even if its id is null or duplicated.
    """
    row_key = struct(col(DOC_ID), xxhash64(TEXT, "source", lit(""), "lang")).alias(
        "row"
    )
    predictions = identify_languages(
        extract_document_evidence(docs), profiles, [row_key, "lang"], config
    )
    changed = predictions.filter(
        ~col("kept") | ~col("lang").eqNullSafe(col("language"))
    )
    updates = id_list(changed.select("row", "language", "kept").dropDuplicates(["row"]))
    joined = docs.select(row_key, struct("*").alias("doc")).join(updates, "row", "left")
    relabelled = (
        col("doc").withField("lang", coalesce("language", "doc.lang")).alias("doc")
    )
    return joined.filter(coalesce("kept", lit(True))).select(relabelled).select("doc.*")


def _with_priors(texts: DataFrame, n_languages: int, parent_weight: float) -> DataFrame:
    """Add each text's ``prior``. Hosts and domains exclude the child's votes to avoid double counting."""

    def sum_votes(column: str) -> Column:
        return array(*(F.sum(col(column)[index]) for index in range(n_languages)))

    def smooth_prior(total_col: str, own_col: str, parent_prior: Column) -> Column:
        other_votes = zip_with(
            total_col, own_col, lambda total, own: greatest(total - own, lit(0.0))
        )
        return _normalize(
            zip_with(
                other_votes,
                parent_prior,
                lambda count, prob: count + parent_weight * prob,
            )
        )

    row_count = F.count("*").alias("count")
    domain = coalesce(nullif(regexp_extract("host", _DOMAIN, 1), lit("")), col("host"))
    hosts = texts.groupBy("host").agg(sum_votes("vote").alias("host_votes"), row_count)
    hosts = materialize(hosts.withColumn("domain", domain))
    domains = materialize(
        hosts.groupBy("domain").agg(
            sum_votes("host_votes").alias("domain_votes"), row_count
        )
    )
    corpus_votes = [
        1 + (votes or 0) for votes in domains.agg(sum_votes("domain_votes")).first()[0]
    ]
    corpus_prior = constant_array(
        (votes / sum(corpus_votes) for votes in corpus_votes), "double"
    )

    known_hosts = hosts.filter(col("host") != "").select("host", "domain", "host_votes")
    host_stats = salted_join(
        known_hosts, domains.drop("count"), "domain", domains
    ).select(
        "host",
        "host_votes",
        smooth_prior("domain_votes", "host_votes", corpus_prior).alias("domain_prior"),
    )
    prior = coalesce(
        smooth_prior("host_votes", "vote", col("domain_prior")), corpus_prior
    )
    return salted_join(texts, host_stats, "host", hosts, "left").select(
        *texts.columns, prior.alias("prior")
    )


def _normalize(weights: Column) -> Column:
    """Divide the weights by their sum."""
    return aggregate(
        weights,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(weights, lambda weight: weight / total),
    )


def _softmax(log_weights: Column) -> Column:
    """Like :func:`_normalize`, but for weights stored in log space to avoid underflow."""
    return aggregate(
        log_weights,
        lit(-math.inf),
        lambda max_weight, weight: greatest(max_weight, weight),
        lambda max_weight: _normalize(
            transform(log_weights, lambda weight: exp(weight - max_weight))
        ),
    )
