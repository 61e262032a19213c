"""Inputs: stored tables, text files, behaviour logs, literals and generated clicks."""
