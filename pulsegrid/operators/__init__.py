"""DataFrame-in, DataFrame-out operators: pull gating, extraction, merge, daily view."""
