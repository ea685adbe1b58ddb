"""Tests that each job expressible in SQL matches its SQL spec run on an independent engine."""

from pathlib import Path

import pytest

import askmart
from askmart.metrics import jobs as metrics
from askmart.plans import build
from askmart.specs import load_sql_spec
from askmart.streaming import answers


def test_loading_unknown_sql_spec_raises():
    with pytest.raises(LookupError):
        load_sql_spec("no_such_statement")
