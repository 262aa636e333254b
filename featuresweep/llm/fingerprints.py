"""Weighted MinHash fingerprints via consistent weighted sampling, using only Spark built-ins.

Two fingerprints match in each sample with probability sum(min(weights)) / sum(max(weights)), the
generalised Jaccard similarity of their weighted terms (Ioffe, Improved Consistent Sampling, 2010).

For every term and sample, hashes draw r and c from Gamma(2, 1) and b from Uniform(0, 1). A term
of weight w has the level t = floor(ln(w) / r + b) and the rank a = c / exp(r (t - b + 1)). The
sample is the term of lowest rank together with its level. Here r = -ln(u1) - ln(u2) and
c = -ln(u3 u4) for uniform u1 to u4, and b = -ln(u2) / r, which is uniform and independent of r.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, lit, sequence, size

N_SAMPLES = 64

# Samples are stored as 16-bit hashes, so distinct samples collide with probability 1 / 65,536.
_SAMPLE_DIGITS = 4
_SAMPLE_MASK = 16**_SAMPLE_DIGITS - 1
# The minimum rank is exponential with the total weight as its rate, so it exceeds this multiple of
# its mean with probability 2e-9. Terms known to rank higher are pruned before taking logarithms.
_HOPELESS = 20


def fingerprint_texts(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    n_samples: int = N_SAMPLES,
) -> DataFrame:
    """Return each document's ``keys`` and a hex ``fingerprint`` of its full text.

    Terms are whitespace-separated words, weighted by term frequency. Null, empty and
    whitespace-only texts share one fingerprint that differs from all others. Rows with duplicate
    keys, including null keys, are merged into one row using each term's maximum weight. Rank ties
    go to the lower hash. Other columns are ignored regardless of name, and empty input produces
    empty output. Only the minimum-rank samples are shuffled, never the texts.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    input_df = documents.select(*keys, text_column).toDF(*key_aliases, "text")
    draws = (
        _compute_term_weights(input_df, key_aliases)
        .selectExpr("*", f"explode(sequence(0, {n_samples - 1})) AS sample_no")
        .selectExpr("*", *_hash_to_uniforms("term ^ (2 * sample_no)", "u1", "u2"))
        .selectExpr("*", *_hash_to_uniforms("term ^ (2 * sample_no + 1)", "u3", "u4"))
    )
    rank_lower_bound = "(1 - u3 * u4) * if(weight * u1 < 1, u1, u1 * u2 / weight)"
    ranked = (
        draws.filter(f"{rank_lower_bound} < cutoff")
        .selectExpr("*", "-ln(u1) AS above", "-ln(u2) AS below")
        .selectExpr("*", "floor((log_weight + below) / (above + below)) AS level")
        .selectExpr(
            "*", "ln(-ln(u3 * u4)) - (above + below) * level - above AS log_rank"
        )
    )
    # Pack the rank into the high bits and the sample into the low bits, so min() selects both.
    packed = (
        f"bigint(log_rank * {2**32}D) * {_SAMPLE_MASK + 1} "
        f"+ (xxhash64(term, level, sample_no) & {_SAMPLE_MASK})"
    )
    samples = ranked.groupBy(*key_aliases, "sample_no").agg(
        expr(f"min({packed}) AS winner")
    )
    digits = f"lpad(hex(winner & {_SAMPLE_MASK}), {_SAMPLE_DIGITS}, '0') AS digits"
    digest = f"lower(array_join(sort_array(collect_list(struct(sample_no, {digits}))).digits, ''))"
    return samples.groupBy(*key_aliases).agg(expr(digest)).toDF(*keys, "fingerprint")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching fingerprint samples."""
    width = lit(_SAMPLE_DIGITS)
    starts = sequence(lit(1), length(left), width)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return size(matches) / size(starts)


def _compute_term_weights(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute term frequencies within each row by run-length encoding the sorted word hashes.

    The first term of each text is never pruned, so every sample has at least one candidate.
    """
    words = r"array_remove(split(coalesce(text, ''), '\\s+'), '')"
    run_ends = "filter(sequence(1, size(terms)), i -> i = size(terms) OR terms[i] != terms[i - 1])"
    runs = f"""transform(ends, (stop, run) -> struct(
        terms[stop - 1] AS term,
        double(stop - if(run = 0, 0, ends[run - 1])) AS weight,
        if(run = 0, double('inf'), {_HOPELESS}D / size(terms)) AS cutoff))"""
    return (
        df.selectExpr(
            *keys, f"sort_array(transform({words}, word -> xxhash64(word))) AS terms"
        )
        .selectExpr(*keys, "if(size(terms) = 0, array(0L), terms) AS terms")
        .selectExpr("*", f"{run_ends} AS ends")
        .selectExpr(*keys, f"inline({runs})")
        .selectExpr("*", "ln(weight) AS log_weight")
    )


def _hash_to_uniforms(seed: str, high_col: str, low_col: str) -> list[str]:
    """Build SQL expressions for two uniform values in (0, 1) from a hash's high and low halves."""
    halves = {
        high_col: f"shiftrightunsigned(xxhash64({seed}), 32)",
        low_col: f"xxhash64({seed})",
    }
    mask, scale = 2**32 - 1, 2.0**-32
    return [
        f"(({bits} & {mask}) + 0.5D) * {scale!r}D AS {name}"
        for name, bits in halves.items()
    ]
