-- A refreshed fact equals a rebuilt one.
{{hourly_fact_build}}
