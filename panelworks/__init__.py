"""panelworks: Spark DataFrame operators and jobs for per-area daily health panels.

The library cleans, checks and combines per-entity time series (daily case
reports, vaccination reports and a yearly life-expectancy indicator feed)
into silver tables, data-quality metrics and a country-year gold table.
Every transform is a lazy DataFrame-to-DataFrame function; jobs that write
take their locations as arguments.
"""

__version__ = "0.1.0"
