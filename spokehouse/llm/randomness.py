"""Statistical tests of whether a string was drawn uniformly at random from its encoding's alphabet."""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode secret keys, ordered from smallest to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "-_",
}

# The 13 most frequent letters in European languages.
_COMMON_LETTERS = "etaoinsrhldcu"


@dataclass(frozen=True)
class RandomnessTestResults:
    """P-values under the null hypothesis that a string's characters are independent and uniformly distributed."""

    symbols: float
    classes: float
    runs: float
    serial: float

    @property
    def p_value(self) -> float:
        """The minimum p-value of the four tests, with the Sidak correction for multiple comparisons."""
        return 1 - (1 - min(self.symbols, self.classes, self.runs, self.serial)) ** 4


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token. Numbers and single-case words return None."""
    if token.isdigit() or token.isalpha() and (token.islower() or token.isupper()):
        return None
    symbols = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if symbols.issubset(alphabet)),
        None,
    )


def run_randomness_tests(token: str, encoding: str) -> RandomnessTestResults:
    """Run the uniformity, runs and serial correlation tests on a token of at least two characters.

    Uniformity is tested per symbol, which detects repetition, and per character class, which detects
    natural-language words even when the token is shorter than its alphabet.
    """
    alphabet = ENCODINGS[encoding]
    symbol_counts = Counter(token)
    class_counts: Counter = Counter()
    for symbol, count in symbol_counts.items():
        class_counts[_character_class(symbol)] += count
    centred_ranks = {
        symbol: rank - (len(alphabet) - 1) / 2 for rank, symbol in enumerate(alphabet)
    }
    lag_products = [
        centred_ranks[first] * centred_ranks[second]
        for first, second in pairwise(token)
    ]
    # A run ends when adjacent symbols cross the alphabet's midpoint, which has probability 1/2 in a random string.
    crossings = sum(product < 0 for product in lag_products)
    num_pairs = len(lag_products)
    variance = (len(alphabet) ** 2 - 1) / 12
    return RandomnessTestResults(
        symbols=_uniformity_p_value(symbol_counts, Counter(alphabet)),
        classes=_uniformity_p_value(
            class_counts, Counter(map(_character_class, alphabet))
        ),
        runs=_two_sided_p_value((2 * crossings - num_pairs) / math.sqrt(num_pairs)),
        serial=_two_sided_p_value(
            sum(lag_products) / (variance * math.sqrt(num_pairs))
        ),
    )


def _character_class(symbol: str) -> tuple[bool, bool, bool]:
    return symbol.isalpha(), symbol.isupper(), symbol.lower() in _COMMON_LETTERS


def _uniformity_p_value(observed: Counter, bin_sizes: Counter) -> float:
    """Return the p-value of Pearson's chi-squared test, with expected counts proportional to ``bin_sizes``."""
    per_symbol = observed.total() / bin_sizes.total()
    statistic = sum(
        (observed[key] - size * per_symbol) ** 2 / (size * per_symbol)
        for key, size in bin_sizes.items()
    )
    return chi_squared_tail(statistic, len(bin_sizes) - 1)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Evaluate the chi-squared survival function using the finite series for integer degrees of freedom."""
    half_statistic = statistic / 2
    if half_statistic == 0:
        return 1.0
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half_statistic)) if dof % 2 else 0))


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
