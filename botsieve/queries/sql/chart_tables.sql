SELECT chart_no, chart, row_count, accounts_covered::BIGINT AS accounts_covered
FROM (SELECT 1, 'tier_distribution', count(*), coalesce(sum(account_count), 0) FROM {tier_distribution}
      UNION ALL
      SELECT 2, 'score_histogram', count(*), coalesce(sum(account_count), 0) FROM {score_histogram}
      UNION ALL
      SELECT 3, 'signal_correlation', count(*), NULL FROM {signal_correlation}
      UNION ALL
      SELECT 4, 'logins_vs_posts', count(*), coalesce(sum(account_count), 0) FROM {logins_vs_posts}
      UNION ALL
      SELECT 5, 'ff_ratio_box_stats', count(*), coalesce(sum(account_count), 0) FROM {ff_ratio_box_stats}
      UNION ALL
      SELECT 6, 'age_vs_risk', count(*), coalesce(sum(account_count), 0) FROM {age_vs_risk})
     charts(chart_no, chart, row_count, accounts_covered)
