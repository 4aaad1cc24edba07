"""Column expressions that test whether a token is plausibly uniformly random over its encoding's alphabet."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    exp,
    greatest,
    length,
    lit,
    log,
    pi,
    regexp,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    transform,
    translate,
    upper,
    when,
)

from cartilha.llm.columns import case_when, let, total
from cartilha.operators.frames import make_struct

# Alphabets used to encode secrets, ordered from smallest to largest.
ALPHABETS = {
    "hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
}

_CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")


def canonicalize_token(token: Column) -> Column:
    """Uppercase single-case alphanumeric tokens, convert URL-safe base64 to standard base64 and strip padding."""
    case_normalized = when(token.rlike("^[a-z0-9=]*$"), upper(token)).otherwise(token)
    return translate(case_normalized, "-_=", "+/")


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that contains every character of a canonical token."""
    return case_when(
        (token.rlike(f"^[{alphabet}]*$"), name) for name, alphabet in ALPHABETS.items()
    )


def get_alphabet(encoding: Column) -> Column:
    return case_when(
        (encoding == name, alphabet) for name, alphabet in ALPHABETS.items()
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal survival function to within 0.3% (Börjesson and Sundberg, 1979)."""

    def survival_function(z: Column) -> Column:
        tail_prob = (
            exp(-z * z / 2)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
            / sqrt(2 * pi())
        )
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, survival_function)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _uniformity_p_value(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Run Pearson's chi-squared test for uniform symbol frequencies."""
    squares = transform(
        split(alphabet, ""), lambda symbol: F.pow(n - length(replace(token, symbol)), 2)
    )
    return _chi_squared_tail(total(squares) * k / n - n, k - 1)


def _class_balance_p_value(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Run a chi-squared test on uppercase, lowercase and non-letter counts. Pooling retains power on short tokens."""
    classes = F.filter(
        lit(list(_CHARACTER_CLASSES)), lambda pattern: regexp(alphabet, pattern)
    )
    squares = transform(
        classes,
        lambda pattern: F.pow(regexp_count(token, pattern), 2)
        / regexp_count(alphabet, pattern),
    )
    return _chi_squared_tail(total(squares) * k / n - n, size(classes) - 1)


def _autocorrelation_p_value(values: Column, n: Column) -> Column:
    """Run a two-sided test for lag-1 autocorrelation. Assumes values with mean 0 and variance 1."""
    products = let(
        values,
        lambda arr: transform(
            F.slice(arr, 2, size(arr)), lambda next_value, i: next_value * arr[i]
        ),
    )
    return 2 * _normal_tail(F.abs(total(products)) / sqrt(n - 1))


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return the p-values of four randomness tests on a canonical token of at least two characters.

    Small p-values suggest the token is not random. ``runs`` tests the number of runs above and below
    the alphabet's midpoint, and ``serial`` tests the correlation between adjacent symbols.
    """

    def compute_p_values(inputs: Column) -> Column:
        token = inputs["token"]
        alphabet = inputs["alphabet"]
        n = inputs["n"]
        k = inputs["k"]
        positions = transform(
            split(token, ""), lambda symbol: F.position(symbol, alphabet)
        )
        z_scores = transform(
            positions,
            lambda position: (position - (k + 1) / 2) / sqrt((k * k - 1) / 12),
        )
        return let(
            z_scores,
            lambda values: make_struct(
                uniformity=_uniformity_p_value(token, alphabet, n, k),
                balance=_class_balance_p_value(token, alphabet, n, k),
                runs=_autocorrelation_p_value(
                    transform(values, lambda value: signum(value)), n
                ),
                serial=_autocorrelation_p_value(values, n),
            ),
        )

    lengths = {"n": length(token).cast("double"), "k": length(alphabet).cast("double")}
    return let(make_struct(token=token, alphabet=alphabet, **lengths), compute_p_values)


def combine_p_values(p_values: Column) -> Column:
    """Combine the p-values of the four randomness tests using Fisher's method."""
    product = let(
        p_values, lambda p: p["uniformity"] * p["balance"] * p["runs"] * p["serial"]
    )
    return let(
        -log(greatest(product, lit(1e-300))),
        lambda h: exp(-h) * (1 + h + h**2 / 2 + h**3 / 6),
    )
