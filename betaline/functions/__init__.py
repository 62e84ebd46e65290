"""Column expressions that never raise on invalid values, regardless of ANSI mode."""
