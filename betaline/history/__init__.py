"""Time-varying reference data: corporate actions, sector weights and macroeconomic readings."""
