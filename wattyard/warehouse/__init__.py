"""The layered order warehouse: landing (ODS), detail (DWD), summaries (DWS), dashboard (ADS)."""
