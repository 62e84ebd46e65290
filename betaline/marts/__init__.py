"""The core models: clean bars, returns, rolling betas and the dashboard marts built on them."""
