"""Harvest, clean, label and analyze the links of an archived news front page on Spark."""

import sys

from pyspark import cloudpickle

from ledeline.session import build_session
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile

__all__ = ["EXAMPLE_SITE", "SiteProfile", "build_session"]

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
