"""Column expressions shared by the operators: money, time, tickers, JSON and text."""
