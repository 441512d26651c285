"""Column expressions shared by the jobs."""

from cadenza.functions.exprs import (
    full_name,
    line_revenue,
    mean_half_up,
    money,
    pct_half_up,
    yr_mo,
)
