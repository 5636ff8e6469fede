"""Tests for secret scanning. All keys and passwords are fake; most come from a seeded random generator."""

import random
import re

import pytest

from spokehouse.llm import queries
from spokehouse.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    run_randomness_tests,
)

NON_SECRET_TOKENS = (
    "AbstractSingletonProxyFactoryBean2 get_user_account_details_by_id usr/local/share/applications/x11 "
    "Donaudampfschifffahrtsgesellschaft 123e4567-e89b-12d3-a456-426614174000 2020-01-06T14-30-01_backup_final "
    "314159265358979323846264338327 ABCDEFGHIJKLMNOPQRSTUVWXYZ012345 a1a1a1a1a1a1a1a1a1a1a1a1 ------------------------"
)


def generate_fake_key(encoding: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def find_known_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_chi_squared_tail_matches_reference_values():
    reference_values = [
        (3.841, 1, 0.05),
        (9.210, 2, 0.01),
        (11.070, 5, 0.05),
        (79.082, 60, 0.05),
        (0, 3, 1),
    ]
    for statistic, degrees_of_freedom, p_value in reference_values:
        assert chi_squared_tail(statistic, degrees_of_freedom) == pytest.approx(
            p_value, abs=1e-4
        )


def test_each_randomness_test_detects_its_target_pattern():
    assert run_randomness_tests("0f" * 16, "hex").symbols < 1e-6
    assert run_randomness_tests("thisIsNotRandomAtAll", "base62").classes < 1e-5
    alternating = run_randomness_tests("08192a3b4c5d6e7f" * 2, "hex")
    assert (
        alternating.runs < 1e-6 and min(alternating.symbols, alternating.classes) > 0.5
    )
    sequential = run_randomness_tests("0123456789abcdeffedcba9876543210", "hex")
    assert (
        sequential.serial < 1e-5 and min(sequential.symbols, sequential.classes) > 0.5
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_key_p_values_are_approximately_uniform(encoding):
    assert infer_encoding(generate_fake_key(encoding, 600, 0)) == encoding
    p_values = [
        run_randomness_tests(generate_fake_key(encoding, 32, seed), encoding).p_value
        for seed in range(1000)
    ]
    assert (
        sum(p < 0.001 for p in p_values) < 10
        and 50 < sum(p < 0.1 for p in p_values) < 140
    )
