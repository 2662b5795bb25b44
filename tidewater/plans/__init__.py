"""Marts, KPIs, analyses, refresh jobs and the model graph."""
