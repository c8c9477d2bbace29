"""Pure-Python reference implementations of the analyses, independent of the Spark code and the SQL."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from statistics import fmean
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.helpers import build_reference_lexicon, reference_tokenize
from threadtone.sources.dataset import TABLE_SCHEMAS

NOW = datetime(2024, 1, 1, tzinfo=UTC)


def group_by_key(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def sign(number):
    return (number > 0) - (number < 0)


def compute_weights(examples):
    return {
        word: positive - negative
        for word, positive, negative in build_reference_lexicon(examples)
    }


def lookup_weights(texts, weights):
    return [
        weights[word]
        for text in texts
        for word in reference_tokenize(text)
        if word in weights
    ]


def get_review_label(review):
    return (
        None
        if review.overall is None
        else 1 if review.overall >= 4 else 0 if review.overall <= 2 else None
    )


def community(record):
    return record.subreddit_name_prefixed and record.subreddit_name_prefixed.lower()


def created(comment):
    try:
        return datetime.fromtimestamp(comment.created_utc, UTC)
    except (TypeError, ValueError, OverflowError, OSError):
        return None


def get_quota(request):
    return 5000 if request.min_messages is None else request.min_messages


class InMemoryTables:
    """The tables of a data directory loaded into memory, plus derived data shared across analyses."""

    def __init__(self, data_dir):
        for name in TABLE_SCHEMAS:
            records = pq.read_table(
                f"{data_dir}/{name}.parquet", coerce_int96_timestamp_unit="us"
            ).to_pylist()
            setattr(self, name, [SimpleNamespace(**record) for record in records])
        self.examples = [
            (row.text, row.label) for row in self.training_texts if row.label in (0, 1)
        ]
        self.rated = [
            (review.review_text, get_review_label(review)) for review in self.reviews
        ]
        self.weights = compute_weights(self.examples)
        self.thread = {thread.thread_id: thread for thread in self.threads}
        self.job_messages = group_by_key(
            self.messages, lambda message: message.job_guid
        )
        self.fetches = group_by_key(
            sorted(self.raw_comments, key=lambda c: c.retrieved_utc),
            lambda c: c.comment_id,
        )
        latest = (fetches[-1] for fetches in self.fetches.values())
        upvoted = (
            comment
            for comment in latest
            if (comment.score or 0) > 0 and comment.author is not None
        )
        self.usable = [
            comment for comment in upvoted if comment.body not in (None, "[removed]")
        ]

    def known(self, records):
        return lookup_weights((record.body for record in records), self.weights)

    def sentiment(self, *records):
        return sum(self.known(records))

    def held_out_scores(self, fold):
        """Return (label, score) per text in a fold, training on the other folds; score is None if no word is in the lexicon."""
        labeled = [row for row in self.training_texts if row.label in (0, 1)]
        weights = compute_weights(
            (row.text, row.label) for row in labeled if row.text_id % 5 != fold
        )
        held_out = (
            (row.label, lookup_weights([row.text], weights))
            for row in labeled
            if row.text_id % 5 == fold
        )
        return [
            (label, sum(token_weights) if token_weights else None)
            for label, token_weights in held_out
        ]


class ReferenceAnalyses(InMemoryTables):
    """Each method yields the expected rows for the query of the same name."""

    def reusable_verdicts(self):
        results_by_job = group_by_key(
            self.job_results, lambda result: result.jobid.upper()
        )
        for request in self.requests:
            search_key = (request.subreddit or "").lower(), extract_terms(request.topic)
            candidates = [
                (job.created_datetime, job.guid, *verdicts)
                for job in self.jobs
                if len(
                    verdicts := {
                        result.results for result in results_by_job[job.guid.upper()]
                    }
                )
                == 1
                and (job.subreddit.lower(), extract_terms(job.topic)) == search_key
                and timedelta(0)
                <= NOW - job.created_datetime.replace(tzinfo=UTC)
                <= timedelta(30)
                and get_quota(job) >= get_quota(request)
            ]
            if (
                candidates
                and all(search_key)
                and request.id not in {job.id for job in self.jobs}
            ):
                created_at, guid, result = max(candidates)
                yield request.id, guid, created_at, result

    def overtaken_verdicts(self):
        for job in self.jobs:
            matching_thread_ids = {
                thread.thread_id
                for thread in self.threads
                if (thread.subreddit and thread.subreddit.lower())
                == job.subreddit.lower()
                and set() < extract_terms(job.topic) <= extract_terms(thread.title)
                and created(thread)
                and NOW - timedelta(365) <= created(thread) <= NOW
            }
            comments = [
                c
                for c in self.usable
                if c.thread_id in matching_thread_ids
                and c.depth is not None
                and c.depth < 4
            ]
            by_period = group_by_key(
                filter(created, comments),
                lambda c: created(c) <= job.created_datetime.replace(tzinfo=UTC),
            )
            if by_period:
                score_before = self.sentiment(*by_period[True])
                score_since = self.sentiment(*by_period[False])
                flipped = (
                    (score_before >= 0) != (score_before + score_since >= 0)
                    if self.known(by_period[True])
                    else None
                )
                yield job.guid, len(by_period[True]), len(
                    by_period[False]
                ), score_before, score_since, flipped

    def community_relative_verdicts(self):
        community_weights = {
            name: self.known(comments)
            for name, comments in group_by_key(self.usable, community).items()
            if name
        }
        for job_guid, messages in self.job_messages.items():
            with_baseline = [
                message
                for message in messages
                if community_weights.get(community(message))
            ]
            if token_weights := self.known(with_baseline):
                baseline = sum(
                    len(self.known([message]))
                    * fmean(community_weights[community(message)])
                    for message in with_baseline
                )
                yield job_guid, sum(token_weights), baseline, int(
                    sum(token_weights) >= baseline
                )

    def vote_weighted_verdicts(self):
        for job_guid, messages in self.job_messages.items():
            if token_weights := self.known(messages):
                weighted_score = sum(
                    message.score * self.sentiment(message) for message in messages
                )
                yield job_guid, sum(token_weights), int(
                    sum(token_weights) >= 0
                ), weighted_score, int(weighted_score >= 0)

    def class_balanced_verdicts(self):
        pos_counts, neg_counts = (
            {row[0]: row[index] for row in build_reference_lexicon(self.rated)}
            for index in (1, 2)
        )
        for job_guid, messages in self.job_messages.items():
            pos_weights, neg_weights = (
                lookup_weights((m.body for m in messages), counts)
                for counts in (pos_counts, neg_counts)
            )
            if pos_weights:
                balanced_score = sum(pos_weights) / sum(pos_counts.values()) - sum(
                    neg_weights
                ) / sum(neg_counts.values())
                yield job_guid, sum(pos_weights), sum(neg_weights), int(
                    sum(pos_weights) >= sum(neg_weights)
                ), balanced_score, int(balanced_score >= 0)

    def verdict_flips_after_retraining(self):
        retrained_weights = compute_weights(self.examples + self.rated)
        for job_guid, messages in self.job_messages.items():
            old_weights = self.known(messages)
            new_weights = lookup_weights(
                (message.body for message in messages), retrained_weights
            )
            if old_weights:
                yield job_guid, sum(old_weights), sum(new_weights), (
                    sum(old_weights) < 0
                ) != (sum(new_weights) < 0)
            elif new_weights:
                yield job_guid, None, sum(new_weights), None

    def verdict_convergence(self):
        for job_guid, messages in group_by_key(
            (m for m in self.messages if m.created), lambda message: message.job_guid
        ).items():
            prefixes = [
                [m for m in messages if m.created <= cutoff]
                for cutoff in sorted({m.created for m in messages})
            ]
            verdicts = [
                (len(prefix), self.sentiment(*prefix) >= 0) for prefix in prefixes
            ]
            flip_positions = [
                position
                for (_, previous), (position, current) in pairwise(verdicts)
                if previous != current
            ]
            yield job_guid, len(messages), self.sentiment(*messages), len(
                flip_positions
            ), max(flip_positions, default=len(prefixes[0]))

    def verdict_threshold_curve(self):
        scored = [
            (label, score)
            for label, score in self.held_out_scores(0)
            if score is not None
        ]
        for threshold in {score for _, score in scored}:
            confusion = Counter((label, score >= threshold) for label, score in scored)
            accuracy = (confusion[1, 1] + confusion[0, 0]) / len(scored)
            yield threshold, confusion[1, 1], confusion[0, 1], confusion[
                1, 0
            ], confusion[0, 0], accuracy

    def cross_validate_lexicon(self):
        for fold in range(5):
            scores = self.held_out_scores(fold)
            confusion = Counter(
                (label, score >= 0) for label, score in scores if score is not None
            )
            accuracy = (confusion[1, 1] + confusion[0, 0]) / confusion.total()
            yield fold, confusion[1, 1], confusion[0, 1], confusion[0, 0], confusion[
                1, 0
            ], len(scores) - confusion.total(), accuracy

    def explain_job_verdicts(self):
        for job_guid, messages in self.job_messages.items():
            word_counts = Counter(
                word
                for m in messages
                for word in reference_tokenize(m.body)
                if word in self.weights
            )
            contributions = [
                (word, count, self.weights[word], count * self.weights[word])
                for word, count in word_counts.items()
            ]
            for rank, contribution in enumerate(
                sorted(contributions, key=lambda row: (-abs(row[3]), row[0]))[:10], 1
            ):
                yield job_guid, rank, *contribution, self.sentiment(*messages)

    def extreme_job_messages(self):
        for job_guid, messages in self.job_messages.items():
            for polarity, direction in [("positive", 1), ("negative", -1)]:
                scored_bodies = {
                    (m.body, self.sentiment(m))
                    for m in messages
                    if sign(self.sentiment(m)) == direction
                }
                for rank, row in enumerate(
                    sorted(scored_bodies, key=lambda row: (-abs(row[1]), row[0]))[:3], 1
                ):
                    yield job_guid, polarity, rank, *row

    def lexicon_coverage(self):
        for job_guid, messages in self.job_messages.items():
            n_tokens = sum(len(reference_tokenize(m.body)) for m in messages)
            n_matched = len(self.known(messages))
            n_scored = sum(bool(self.known([message])) for message in messages)
            yield job_guid, len(messages), n_scored, n_tokens, n_matched, (
                n_matched / n_tokens if n_tokens else None
            )

    def thread_sentiment(self):
        for thread_id, comments in group_by_key(
            self.usable, lambda comment: comment.thread_id
        ).items():
            polarity_counts = Counter(sign(self.sentiment(c)) for c in comments)
            total = self.sentiment(*comments)
            title = self.thread[thread_id].title if thread_id in self.thread else None
            verdict = int(total >= 0) if self.known(comments) else None
            yield thread_id, title, len(comments), polarity_counts[1], polarity_counts[
                -1
            ], total, verdict

    def subreddit_sentiment_trend(self):
        dated_comments = [
            comment
            for comment in self.usable
            if community(comment) and created(comment)
        ]
        weekly_comments = group_by_key(
            dated_comments,
            lambda c: (
                community(c),
                created(c).date() - timedelta(created(c).weekday()),
            ),
        )
        for (subreddit, week), comments in weekly_comments.items():
            rolling_window = [
                comment
                for lag in range(4)
                for comment in weekly_comments.get(
                    (subreddit, week - timedelta(7 * lag)), []
                )
            ]
            yield subreddit, week, len(comments), self.sentiment(
                *comments
            ), self.sentiment(*rolling_window) / len(rolling_window)

    def topic_sentiment_by_subreddit(self):
        valid_thread_ids = {
            thread.thread_id for thread in self.threads if thread.subreddit is not None
        }
        valid_comments = [
            comment for comment in self.usable if comment.thread_id in valid_thread_ids
        ]
        for topic in {
            frozenset(extract_terms(request.topic)) for request in self.requests
        } - {frozenset()}:
            topic_comments = (
                comment
                for comment in valid_comments
                if topic <= extract_terms(self.thread[comment.thread_id].title)
            )
            for subreddit, comments in group_by_key(
                topic_comments, lambda c: self.thread[c.thread_id].subreddit.lower()
            ).items():
                yield " ".join(sorted(topic)), subreddit, len(comments), self.sentiment(
                    *comments
                )

    def reply_sentiment_agreement(self):
        polarities = {
            comment.comment_id: sign(self.sentiment(comment)) for comment in self.usable
        }
        replies = (
            c
            for c in self.usable
            if c.parent_id in polarities and c.parent_id != c.comment_id
        )
        for key, pair_count in Counter(
            (community(c), polarities[c.parent_id], polarities[c.comment_id])
            for c in replies
        ).items():
            yield *key, pair_count

    def audit_job_store(self):
        guid_counts = {
            "messages": Counter(message.job_guid.upper() for message in self.messages),
            "results": Counter(result.jobid.upper() for result in self.job_results),
            "updates": Counter(update.guid.upper() for update in self.status_updates),
        }
        for table, counts in guid_counts.items():
            for guid in counts.keys() - {job.guid.upper() for job in self.jobs}:
                yield guid, f"{table}_without_job", counts[guid]
        submitted_guids = {
            job.guid.upper() for job in self.jobs if job.job_status == "CALLED SPARK"
        }
        yield from (
            (guid, "job_without_messages", 0)
            for guid in submitted_guids - guid_counts["messages"].keys()
        )
        yield from (
            (guid, "job_without_result", 0)
            for guid in submitted_guids - guid_counts["results"].keys()
        )

    def job_status_transitions(self):
        updates = sorted(
            {update.seq: update for update in self.status_updates}.values(),
            key=lambda u: u.seq,
        )
        transitions = [
            pair
            for job_updates in group_by_key(updates, lambda u: u.guid.upper()).values()
            for pair in pairwise(job_updates)
        ]
        for statuses, group in group_by_key(
            transitions, lambda pair: (pair[0].status, pair[1].status)
        ).items():
            deltas = (
                (b.updated_at - a.updated_at).total_seconds()
                for a, b in group
                if a.updated_at and b.updated_at
            )
            durations = [delta for delta in deltas if delta >= 0]
            job_guids = {first.guid.upper() for first, _ in group}
            yield *statuses, len(group), len(job_guids), len(durations), (
                fmean(durations) if durations else None
            ), max(durations, default=None)

    def most_polar_words(self):
        for polarity, direction in [("positive", 1), ("negative", -1)]:
            polar_words = [
                row
                for row in build_reference_lexicon(self.examples)
                if sign(row[1] - row[2]) == direction
            ]
            for rank, row in enumerate(
                sorted(polar_words, key=lambda row: (-abs(row[1] - row[2]), row[0]))[
                    :100
                ],
                1,
            ):
                yield polarity, rank, *row, row[1] - row[2]

    def word_polarity_by_source(self):
        for source, reviews in group_by_key(
            self.reviews, lambda review: review.review_source
        ).items():
            other_source_weights = compute_weights(
                (r.review_text, get_review_label(r))
                for r in self.reviews
                if r.review_source != source
            )
            for word, positive, negative in build_reference_lexicon(
                (r.review_text, get_review_label(r)) for r in reviews
            ):
                other_weight = other_source_weights.get(word, 0)
                yield source, word, positive, negative, other_weight, (
                    positive - negative
                ) * other_weight < 0

    def frequent_unknown_words(self):
        for subreddit, messages in group_by_key(
            filter(community, self.messages), community
        ).items():
            oov_occurrences = (
                (word, m.job_guid)
                for m in messages
                for word in reference_tokenize(m.body)
                if word not in self.weights
            )
            counts = [
                (word, len(group), len(set(group)))
                for word, group in group_by_key(
                    oov_occurrences, lambda pair: pair[0]
                ).items()
            ]
            for rank, row in enumerate(
                sorted(counts, key=lambda row: (-row[1], row[0]))[:20], 1
            ):
                yield subreddit, rank, *row

    def approx_frequent_words(self):
        word_counts = Counter(
            word
            for comment in self.raw_comments
            for word in reference_tokenize(comment.body)
        )
        yield from (
            (word, count, word_counts.total())
            for word, count in word_counts.items()
            if 1000 * count >= word_counts.total()
        )

    def naive_bayes_job_verdicts(self):
        lexicon = build_reference_lexicon(self.examples)
        class_counts = Counter(label for _, label in self.examples)
        pos_total, neg_total = (
            sum(row[index] + 1 for row in lexicon) for index in (1, 2)
        )
        likelihood_ratios = {
            word: (positive + 1) / pos_total / ((negative + 1) / neg_total)
            for word, positive, negative in lexicon
        }
        for job_guid, messages in self.job_messages.items():
            message_ratios = filter(
                None,
                (
                    lookup_weights([message.body], likelihood_ratios)
                    for message in messages
                ),
            )
            if posterior_odds := [
                math.prod(ratios) * (class_counts[1] + 1) / (class_counts[0] + 1)
                for ratios in message_ratios
            ]:
                mean_probability = fmean(odds / (1 + odds) for odds in posterior_odds)
                yield job_guid, len(posterior_odds), mean_probability, int(
                    mean_probability >= 0.5
                )

    def train_word_pair_lexicon(self):
        counts = Counter(
            (bigram, label)
            for text, label in self.examples
            for bigram in pairwise(reference_tokenize(text))
        )
        for bigram in {bigram for bigram, _ in counts}:
            yield *bigram, counts[bigram, 1], counts[bigram, 0], (
                counts[bigram, 1] - counts[bigram, 0]
            ) * self.weights[bigram[1]] < 0

    def comment_revision_history(self):
        for comment_id, fetches in self.fetches.items():
            revisions = [
                fetches[0],
                *(
                    current
                    for previous, current in pairwise(fetches)
                    if current.body != previous.body
                ),
            ]
            end_times = [*(revision.retrieved_utc for revision in revisions[1:]), None]
            previous_score = None
            for version, (revision, valid_to) in enumerate(
                zip(revisions, end_times), 1
            ):
                change_type, score = (
                    ("removed", 0)
                    if revision.body == "[removed]"
                    else ("edited", self.sentiment(revision))
                )
                change_type, score_delta = (
                    ("first", None)
                    if version == 1
                    else (change_type, score - previous_score)
                )
                yield comment_id, version, revision.retrieved_utc, valid_to, change_type, revision.body, score, score_delta
                previous_score = score

    def find_automated_authors(self):
        with_author = (
            comment for comment in self.usable if comment.author != "[deleted]"
        )
        for author, comments in group_by_key(
            with_author, lambda comment: comment.author
        ).items():
            duplicates = [
                c
                for c in comments
                if any(
                    c.body == other.body and c.thread_id != other.thread_id
                    for other in comments
                )
            ]
            yield author, len(comments), len(duplicates), self.sentiment(
                *duplicates
            ), len(duplicates) >= max(3, len(comments) / 2)
