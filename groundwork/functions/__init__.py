"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from groundwork.functions.numeric import ratio, mean, whole, to_whole
from groundwork.functions.dates import days_between, day_of

__all__ = ["ratio", "mean", "whole", "to_whole", "days_between", "day_of"]
