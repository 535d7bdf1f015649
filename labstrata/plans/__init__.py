"""Load orchestration: model definitions, build execution and load history."""
