"""Column expressions used by every job: text normalisation, number and date parsing,
money arithmetic.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
