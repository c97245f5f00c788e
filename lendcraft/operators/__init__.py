"""DataFrame-to-DataFrame steps: fraud rules, risk model, sentiment, normalization,
repayment features, quality checks, time-window helpers and sketches."""
