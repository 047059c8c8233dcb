"""Analyses of incident titles: cleaning, term rankings and TF-IDF descriptions of themes."""
