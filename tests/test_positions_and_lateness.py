"""Streams against their batch twins where they stop midway: late requests, and the replica at a log position."""

from __future__ import annotations

import os

import pytest
from logflow.plans import changelog
from logflow.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_row_images_are_parsed_once(spark, tiny):
    plan = changelog.restore_accounts(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
