-- The rows of each published answer.
SELECT *
FROM (VALUES
    ('coverage_incidence_pairs', (SELECT count(*) FROM coverage_incidence_pairs)),
    ('dose_dropoff', (SELECT count(*) FROM dose_dropoff)),
    ('booster_trend', (SELECT count(*) FROM booster_trend)),
    ('target_size_vs_coverage', (SELECT count(*) FROM target_size_vs_coverage)),
    ('incidence_despite_coverage', (SELECT count(*) FROM incidence_despite_coverage)),
    ('cases_around_introduction', (SELECT count(*) FROM cases_around_introduction)),
    ('cases_first_vs_last', (SELECT count(*) FROM cases_first_vs_last)),
    ('target_covered_by_antigen', (SELECT count(*) FROM target_covered_by_antigen)),
    ('introduction_timeline', (SELECT count(*) FROM introduction_timeline)),
    ('low_coverage_after_introduction', (SELECT count(*) FROM low_coverage_after_introduction)),
    ('priority_coverage_gaps', (SELECT count(*) FROM priority_coverage_gaps)),
    ('regional_incidence', (SELECT count(*) FROM regional_incidence)),
    ('regional_coverage', (SELECT count(*) FROM regional_coverage)),
    ('campaign_trend', (SELECT count(*) FROM campaign_trend)),
    ('goal_progress', (SELECT count(*) FROM goal_progress))
) AS sizes (question, n_rows)
