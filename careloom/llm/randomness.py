"""Statistical tests of whether a string was drawn uniformly at random from an alphabet.

Each test returns a p-value that is uniformly distributed for random strings and small for
structured ones such as words, paths and patterns.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.llm.spans import let

# Alphabets of common encodings, smallest first. Each has an even number of symbols.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
}
SYMBOL_CLASSES = ("[^A-Za-z]", "[A-Z]", "[a-z]")
# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17.
TAIL_SCALE = 0.2316419
TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def infer_encoding(value: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest encoding matching the value, or null."""
    return F.coalesce(
        *(
            F.when(
                value.rlike(f"^[{alphabet}]++$"),
                F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
            )
            for name, alphabet in ENCODINGS.items()
        )
    )


def run_randomness_tests(value: Column, alphabet: Column) -> Column:
    """Return a struct of randomness test p-values for a string of at least two symbols.

    ``uniformity`` is a chi-squared test on symbol counts. It has little power on short strings, so
    ``class_mix`` applies the same test to character classes (non-letter, uppercase and lowercase).
    ``runs`` is a runs test on the lower and upper halves of the alphabet, and ``serial`` tests for
    serial correlation between adjacent symbols.
    """
    n = F.length(value).cast("double")
    k = F.length(alphabet).cast("double")

    def squared_count(symbol: Column) -> Column:
        return (n - F.length(F.replace(value, symbol))) ** 2

    uniformity_chi2 = (
        k / n * _array_sum(F.transform(F.split(alphabet, ""), squared_count)) - n
    )
    class_sizes = [
        F.regexp_count(alphabet, F.lit(class_pattern))
        for class_pattern in SYMBOL_CLASSES
    ]
    class_mix_chi2 = -n + sum(
        F.regexp_count(value, F.lit(class_pattern)) ** 2
        * k
        / n
        / F.greatest(class_size, F.lit(1))
        for class_pattern, class_size in zip(SYMBOL_CLASSES, class_sizes)
    )

    def compute_p_values(deviations: Column) -> Column:
        lag_products = F.transform(
            deviations, lambda x, i: x * F.get(deviations, i + 1)
        )
        lag_products = F.array_compact(lag_products)
        n_runs = 1 + F.size(F.filter(lag_products, lambda product: product < 0))
        variance = (k**2 - 1) / 12
        return F.struct(
            chi_squared_tail(uniformity_chi2, k - 1).alias("uniformity"),
            chi_squared_tail(class_mix_chi2, sum(map(F.signum, class_sizes)) - 1).alias(
                "class_mix"
            ),
            _two_sided_p_value((2 * n_runs - n - 1) / F.sqrt(n - 1)).alias("runs"),
            _two_sided_p_value(
                _array_sum(lag_products) / variance / F.sqrt(n - 1)
            ).alias("serial"),
        )

    centered_indices = F.transform(
        F.split(value, ""), lambda symbol: F.instr(alphabet, symbol) - (k + 1) / 2
    )
    return let(centered_indices, compute_p_values)


def combined_p_value(value: Column, alphabet: Column) -> Column:
    """Combine the tests' p-values using Simes' method, which allows for correlated tests."""

    def apply_simes(p_values: Column) -> Column:
        test_names = ("uniformity", "class_mix", "runs", "serial")
        sorted_p_values = F.sort_array(
            F.array(*(p_values[name] for name in test_names))
        )
        return F.array_min(
            F.transform(
                sorted_p_values, lambda p, rank: p * len(test_names) / (rank + 1)
            )
        )

    return let(run_randomness_tests(value, alphabet), apply_simes)


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + TAIL_SCALE * F.abs(z))
        polynomial = sum(
            coeff * t**power for power, coeff in enumerate(TAIL_COEFFICIENTS, 1)
        )
        tail_prob = polynomial * F.exp(-(z**2) / 2) / F.sqrt(2 * F.pi())
        return F.when(z < 0, 1 - tail_prob).otherwise(tail_prob)

    return let(z, approximate_tail)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _two_sided_p_value(z: Column) -> Column:
    return 2 * normal_tail(F.abs(z))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
