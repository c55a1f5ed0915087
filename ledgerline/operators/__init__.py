"""Reusable steps shared by several reports."""
