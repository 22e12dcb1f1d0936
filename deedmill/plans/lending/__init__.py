"""Jobs for mortgages, liens and the cross-references that track their status."""
