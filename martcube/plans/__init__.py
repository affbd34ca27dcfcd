"""Pipeline steps and questions built from the operators."""
