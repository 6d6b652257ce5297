SELECT year, percent_rounded AS percent_increase FROM (${tv_growth_series}) WHERE is_peak
