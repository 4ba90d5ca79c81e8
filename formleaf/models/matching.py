"""Suggest missing person ids by record linkage that tolerates typos, case and date formats.

Blocking avoids an all-pairs comparison: keys built from attributes and their substrings pair each
unidentified profile with a few known people. These candidates are scored against each other, and
against the hypothesis of a new person, following Fellegi and Sunter (1969). The m-probabilities
(agreement for the same person) and u-probabilities (chance agreement) come from the known rows.

Common names need neither truncated blocks nor per-person scoring. People who share a name are
scored as one group, assuming their dates of birth differ from the profile's. Only those with a
similar date are then looked up and given additional weight.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formleaf.functions.values import null_if_empty, is_full_match
from formleaf.operators.people import PERSON_ATTRIBUTES, MENTION_KEY
from formleaf.operators.skew import skew_safe_join
from formleaf.workspace import pin

MIN_SCORE = 0.5

# Sentinel values entered when the date of birth is unknown.
PLACEHOLDER_BIRTH_DATES = ("1900-01-01",)

# Prior pseudo-counts per agreement level, equivalent to 20 pairs of rows for the same person.
AGREEMENT_PRIOR_COUNTS = {"same": 18.0, "slip": 1.6, "different": 0.4}

# Approximate number of real values within one typo of a given value.
SIMILAR_VALUE_COUNTS = {"forename": 4, "surname": 4, "date_of_birth": 30, "sex": 1}


def _normalize_name(name: Column) -> Column:
    return null_if_empty(F.regexp_replace(F.upper(name), r"[^\p{L}\p{N}]", ""))


def _normalize_date(text: Column, placeholders: Sequence[str]) -> Column:
    day_first_pattern = r"\A([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})\z"
    iso = F.regexp_replace(F.trim(text), day_first_pattern, "$3-$2-$1")
    date = F.when(
        is_full_match(iso, r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?"),
        iso.try_cast("date"),
    )
    return F.when(~date.cast("string").isin(*placeholders), date.cast("string"))


def _build_profile(placeholders: Sequence[str]) -> Column:
    valid_sex = F.regexp_extract(
        F.upper(F.trim("sex")), r"\A(?:(F)(?:EMALE)?|(M)(?:ALE)?)\z", 0
    )
    return F.struct(
        _normalize_name(F.col("forename")).alias("forename"),
        _normalize_name(F.col("surname")).alias("surname"),
        _normalize_date(F.col("date_of_birth"), placeholders).alias("date_of_birth"),
        null_if_empty(F.substring(valid_sex, 1, 1)).alias("sex"),
    )


def _blocking_substrings(text: Column) -> list[Column]:
    """Return four substrings such that any two strings one typo apart share at least one.

    They are the prefix and suffix, sized for the string's length and for that length minus one.
    The middle character is skipped so that an adjacent transposition cannot change both.
    """
    substrings = []
    for length in (F.length(text), F.length(text) - 1):
        half = F.shiftright(length, 1)
        substrings.append(
            F.concat(length.cast("string"), F.lit("<"), F.left(text, half))
        )
        substrings.append(
            F.concat(
                length.cast("string"), F.lit(">"), F.right(text, length - half - 1)
            )
        )
    return substrings


def _hash_combinations(combinations: list[tuple[Column, ...]]) -> Column:
    """Return an array with the hash of each attribute combination that contains no nulls."""
    raw_keys = [
        reduce(lambda a, b: F.concat(a, F.lit("|"), b), parts) for parts in combinations
    ]
    return F.transform(F.array_compact(F.array(raw_keys)), lambda key: F.xxhash64(key))


def _fuzzy_name_pairs(profile: Column) -> list[tuple[Column, Column]]:
    forename = profile["forename"]
    surname = profile["surname"]
    return [(part, surname) for part in _blocking_substrings(forename)] + [
        (forename, part) for part in _blocking_substrings(surname)
    ]


def _name_blocking_keys(profile: Column) -> Column:
    """Return blocking keys that overlap for profiles whose names are at most one typo apart."""
    return _hash_combinations(_fuzzy_name_pairs(profile))


def _date_blocking_keys(profile: Column) -> Column:
    """Return blocking keys for the exact date with either name, or a similar date with both."""
    forename, surname, birth_date = (profile[attr] for attr in PERSON_ATTRIBUTES[:3])
    wildcard = F.lit("*")
    name_pairs = [(forename, wildcard), (wildcard, surname)]
    date_parts = _blocking_substrings(birth_date)[:2]
    return _hash_combinations(
        [(*pair, birth_date) for pair in name_pairs]
        + [(forename, surname, part) for part in date_parts]
    )


def _generate_candidate_pairs(
    newcomers: DataFrame, register: DataFrame, keys: Callable[[Column], Column]
) -> DataFrame:
    """Join each ``profile`` to the groups of known people that share one of its blocking ``keys``.

    People with identical attributes form a group, with its total ``mentions`` and its most
    mentioned member (``likeliest``). Each pair is kept only for its smallest shared key, which
    deduplicates pairs without any task having to hold them in memory.
    """

    def explode_keys(df: DataFrame, column: str) -> DataFrame:
        with_keys = df.withColumn(
            "keys", F.sort_array(F.array_distinct(keys(F.col(column))))
        )
        exploded = with_keys.select(
            "*", F.posexplode_outer("keys").alias("place", "key")
        )
        smaller_keys = F.slice("keys", 1, F.col("place")).alias(f"{column}_keys")
        return exploded.dropna(subset="key").select(*df.columns, "key", smaller_keys)

    groups = register.groupBy(F.struct(*PERSON_ATTRIBUTES).alias("details")).agg(
        F.sum("mentions").alias("mentions"),
        F.max(F.struct("mentions", "known_id")).alias("likeliest"),
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast.
    pairs = skew_safe_join(
        explode_keys(newcomers, "profile"),
        explode_keys(groups, "details").hint("merge"),
        ["key"],
    )
    smaller_key_cols = "profile_keys", "details_keys"
    return pairs.where(~F.arrays_overlap(*smaller_key_cols)).drop(
        "key", *smaller_key_cols
    )


def _agreement_level(left: Column, right: Column) -> Column:
    """Classify two values as ``same``, ``slip`` (one typo) or ``different``; null if either is."""
    edit_distance = F.levenshtein(left, right, 2)
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    is_typo = (edit_distance == 1) | ((edit_distance == 2) & is_anagram)
    return (
        F.when(left == right, "same")
        .when(is_typo, "slip")
        .when(left != right, "different")
    )


def estimate_agreement_rates(known_rows: DataFrame) -> dict[str, dict[str, float]]:
    """Estimate each attribute's m-probabilities: agreement rates between rows for the same person.

    One pair is sampled per person with multiple rows, so frequent people are not overweighted.
    """
    sample_key = F.struct(F.xxhash64(*MENTION_KEY), "profile")
    pairs = known_rows.groupBy("known_id").agg(
        F.min(sample_key).alias("a"), F.max(sample_key).alias("b")
    )
    comparisons = [
        _agreement_level(F.col(f"a.profile.{attr}"), F.col(f"b.profile.{attr}"))
        for attr in PERSON_ATTRIBUTES
    ]
    levels = pairs.where("a != b").select(comparisons).toDF(*PERSON_ATTRIBUTES)
    level_counts = {attr: dict(AGREEMENT_PRIOR_COUNTS) for attr in PERSON_ATTRIBUTES}
    grouped = (
        levels.unpivot([], PERSON_ATTRIBUTES, "detail", "level")
        .dropna()
        .groupBy("detail", "level")
    )
    for attr, level, count in grouped.count().collect():
        level_counts[attr][level] += count
    return {
        attr: {level: count / sum(counts.values()) for level, count in counts.items()}
        for attr, counts in level_counts.items()
    }


def _estimate_chance_agreement(register: DataFrame) -> dict[str, float]:
    """Estimate u-probabilities: how often two different people share an attribute or full name."""
    with_full_name = register.withColumn(
        "full_name", F.concat("forename", F.lit(" "), "surname")
    )
    values = with_full_name.unpivot(
        [], [*PERSON_ATTRIBUTES, "full_name"], "detail", "value"
    ).dropna()
    value_counts = values.groupBy("detail", "value").count()
    count = F.col("count").cast("double")
    u_probability = (F.sum(count * (count - 1)) + 1) / (
        F.sum(count) * (F.sum(count) - 1) + 2
    )
    estimates = dict(value_counts.groupBy("detail").agg(u_probability).collect())
    return dict.fromkeys([*PERSON_ATTRIBUTES, "full_name"], 1.0) | estimates


def _likelihood_ratio(
    rates: dict[str, dict[str, float]], chances: dict[str, float], details: Column
) -> Column:
    """Return the likelihood ratio that ``profile`` matches ``details``. Nulls are neutral."""

    def attribute_ratio(attr: str) -> Column:
        u_exact = chances[attr]
        u_by_level = {
            "same": u_exact,
            "slip": min(1.0, u_exact * SIMILAR_VALUE_COUNTS[attr]),
            "different": 1,
        }
        ratios = [rates[attr][level] / u for level, u in u_by_level.items()]
        ratio_by_level = F.map_from_arrays(F.lit(list(u_by_level)), F.lit(ratios))
        level = _agreement_level(F.col("profile")[attr], details[attr])
        return F.coalesce(F.try_element_at(ratio_by_level, level), F.lit(1.0))

    # Forenames and surnames are correlated within families, so cap the product of their ratios.
    name_ratio = F.least(
        attribute_ratio("forename") * attribute_ratio("surname"),
        F.lit(1 / chances["full_name"]),
    )
    return name_ratio * attribute_ratio("date_of_birth") * attribute_ratio("sex")


def _mismatched_date_placeholder(birth_date: Column) -> Column:
    return F.when(birth_date.isNotNull(), "other")


def _weigh(
    newcomers: DataFrame, register: DataFrame, odds: Callable[[Column], Column]
) -> DataFrame:
    """Return each candidate group's contribution to a profile's ``weight`` and ``best`` member."""
    details = F.col("details")

    def score_pairs(pairs: DataFrame, already_counted: Column) -> DataFrame:
        with_odds = pairs.withColumns(
            {"odds": odds(details), "counted": already_counted}
        )
        weight = F.expr("mentions * greatest(odds - counted, 0)").alias("weight")
        best = F.expr("struct(likeliest.mentions * odds AS weight, likeliest.known_id)")
        return with_odds.select(*newcomers.columns, weight, best.alias("best"))

    masked_register = register.withColumn(
        "date_of_birth", _mismatched_date_placeholder(F.col("date_of_birth"))
    )
    name_weights = score_pairs(
        _generate_candidate_pairs(newcomers, masked_register, _name_blocking_keys),
        F.lit(0.0),
    )
    shares_name_key = F.arrays_overlap(
        _name_blocking_keys(F.col("profile")), _name_blocking_keys(details)
    )
    masked_details = details.withField(
        "date_of_birth", _mismatched_date_placeholder(details["date_of_birth"])
    )
    counted_odds = F.when(shares_name_key, odds(masked_details)).otherwise(0.0)
    return name_weights.union(
        score_pairs(
            _generate_candidate_pairs(newcomers, register, _date_blocking_keys),
            counted_odds,
        )
    )


def _select_best_matches(
    newcomers: DataFrame,
    compute_weights: Callable[[DataFrame], DataFrame],
    new_person_weight: int,
    min_score: float,
) -> DataFrame:
    """Return the ``matched_person_id`` and ``score`` of each profile that reaches ``min_score``.

    Candidate pairs far outnumber people. Spark can hash-aggregate numeric columns, but carrying an
    id would force a sort of all pairs. So scores are computed first, and the ids of accepted
    matches are resolved in a second pass.
    """
    max_weight = F.max("best.weight")
    total_weight = F.sum("weight") + new_person_weight
    score = F.round(max_weight / total_weight, 9).alias("score")
    scored = (
        compute_weights(newcomers.select("profile"))
        .groupBy("profile")
        .agg(max_weight.alias("top"), score)
    )
    top_candidates = compute_weights(
        pin(scored.where(F.col("score") >= min_score))
    ).where("best.weight = top")
    match_aggs = F.max("best.known_id").alias("matched_person_id"), F.max(
        "score"
    ).alias("score")
    return top_candidates.groupBy("profile").agg(*match_aggs)


def match_people(
    people: DataFrame,
    is_known: Column,
    min_score: float = MIN_SCORE,
    placeholder_dates: Sequence[str] = PLACEHOLDER_BIRTH_DATES,
) -> DataFrame:
    """Match each unidentified row of ``people`` to the most likely known person.

    ``people`` has the schema of ``current_people``. Only the ids of rows that satisfy ``is_known``
    are used for training. Below ``min_score``, ``matched_person_id`` and ``score`` are null.
    """
    known_id = F.when(is_known, null_if_empty(F.col("person_id"))).alias("known_id")
    profile = _build_profile(placeholder_dates).alias("profile")
    profiles = pin(people.select(*MENTION_KEY, "person_id", known_id, profile))
    profile_counts = pin(profiles.groupBy("known_id", "profile").count())
    known = profile_counts.where(F.isnotnull("known_id"))
    unknown = profile_counts.where(F.isnull("known_id"))

    def most_frequent_value(attr: str) -> Column:
        value = F.col("profile")[attr].alias("value")
        return F.max(F.when(value.isNotNull(), F.struct("count", value)))[
            "value"
        ].alias(attr)

    mentions = F.sum("count").alias("mentions")
    register = pin(
        known.groupBy("known_id").agg(
            mentions, *map(most_frequent_value, PERSON_ATTRIBUTES)
        )
    )
    rates = estimate_agreement_rates(profiles.where(F.isnotnull("known_id")))
    odds = partial(_likelihood_ratio, rates, _estimate_chance_agreement(register))
    # Good-Turing estimate: unseen people occur about as often as people mentioned exactly once.
    new_person_weight = register.where("mentions = 1").count() + 1

    compute_weights = partial(_weigh, register=register, odds=odds)
    accepted = _select_best_matches(
        unknown, compute_weights, new_person_weight, min_score
    )
    matched = skew_safe_join(
        profiles.where(F.isnull("known_id")), accepted, ["profile"], "left"
    )
    return matched.drop("known_id", "profile")
