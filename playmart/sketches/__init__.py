"""Approximate queries using bounded-size sketches and sampling, for when exact results are too expensive."""
