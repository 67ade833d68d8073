"""Train, compare and apply next-day temperature models.

Row-level data stays on the executors. Only per-date counts, per-feature statistics and model
parameters are collected to the driver.
"""
