SELECT period_month AS ds, component, count(*)::DOUBLE AS y FROM {{_faults}} GROUP BY ALL
