"""Tests for the trading backtest on a synthetic market driven by one theme."""

import random
from datetime import date, timedelta

import pytest

from moodwire.models.backtest import tone_strategy_backtest
from moodwire.models.market import compute_market_returns
from moodwire.sources.tables import RETURNS_SCHEMA
from tests.compare import assert_same_rows
from tests.samples import make_df, write_tables

DAYS = [date(2018, 1, 1) + timedelta(n) for n in range(130)]


def test_market_return_weights_securities_equally(spark):
    security_returns = [
        (1, 0.01),
        (1, 0.01),
        (1, 0.03),
        (2, 0.08),
        (3, None),
        (None, 0.5),
    ]
    returns_df = make_df(
        spark,
        [(security_id, DAYS[0], value) for security_id, value in security_returns],
        RETURNS_SCHEMA,
    )
    assert_same_rows(compute_market_returns(returns_df), [(DAYS[0], 0.05)])


def test_leading_signal_is_traded_from_first_month_with_enough_history(spark, tmp_path):
    tones = random.Random(1).choices(range(-8, 9), k=len(DAYS))
    returns = {
        day: (tone - prev_tone) / 1000 + 0.0005
        for prev_tone, tone, day in zip(tones, tones[1:], DAYS[2:])
    }
    data_dir = write_tables(
        tmp_path,
        mentions=[(1, "u", day, "s", tone) for day, tone in zip(DAYS, tones)],
        gkg=[("u", DAYS[0], "s", "KNOWN;"), ("u", DAYS[-1], "s", "ADDED LATER;")],
        stock_returns=[(1, *daily_return) for daily_return in returns.items()],
    )
    rows = sorted(tone_strategy_backtest(spark, data_dir).collect())
    expected_equity = 1.0
    assert [row.trading_day for row in rows] == DAYS[2:]
    for day, market_return, n_themes, forecast, _, strategy_return, equity in rows:
        # There are 57 (signal, return) pairs before March and 88 before April.
        is_trading = day >= date(2018, 4, 1)
        expected_equity *= 1 + is_trading * abs(returns[day])
        assert (market_return, n_themes) == (returns[day], is_trading)
        assert forecast == (pytest.approx(returns[day]) if is_trading else None)
        assert (strategy_return, equity) == pytest.approx(
            (is_trading * abs(returns[day]), expected_equity)
        )
