"""Lazy DataFrame operators: cleansing, profiling, joins, marts, audit, reports."""
