"""Tests for the tabsift package."""

import pytest

pytest.register_assert_rewrite("tests.brute_force", "tests.support")
