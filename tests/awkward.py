"""Generate small input tables covering edge cases: ties, boundary values, duplicates and malformed content.

All data is synthetic, including the deliberately corrupted JSON, HTML and transcripts.
"""

import io
import json
import random
import wave
from datetime import UTC, datetime, timedelta
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 9, 5, tzinfo=UTC)
START_EPOCH = int(START.timestamp())
DAYS = (0, 1, 2, 3, 5, 6)

# Covers fuzzy match chains, pairs scoring exactly 80 and 90, reordered words, and titles that are empty once normalized.
EDGE_CASE_TITLES = [
    *(
        "abcdefghij",
        "abcdefghxy",
        "abcdefvwxy",
        "abcdtuvwxy",
        "abcdefghiz",
        "ab",
        "abc",
        "b",
    ),
    *(
        "Morning Brief",
        "brief MORNING",
        "The Morning Brief™",
        " Mörning  Brief ",
        "Morning Brief s01e02",
    ),
    *(
        "Deep Dive w/ Sam & Kim",
        "Deep Dive feat. Sam",
        "Ep. 12: Cats vs. Dogs",
        "Żółta Łódź",
    ),
    "ﬁve ½ Ｌives",
    *(
        "The Show",
        "This Is It",
        "東京ラジオ",
        "",
        " \t",
        None,
        "Tech\u00a0Talk 🎙",
        'İstanbul <Live> "Mix"',
    ),
    *("long " * 30 + "tail", "long " * 29 + "tale", "Season 3 Recap_Hour 100"),
]
ITUNES_IDS = ["", "None", None, "", None, "", None, *map(str, range(1, 90))]
CHART_LISTS = [
    (source, platform, country, genre)
    for source in ("alpha", "beta", "gamma")
    for platform, genre in (
        ("orvella", "top_podcasts"),
        ("orvella", "news"),
        (" orvella ", ""),
    )
    for country in ("us", "pl", "a/b =%")
]
WORDS = [
    *"The cats cat's IS and running ran s _x_ café İs 42 -- a] [b morning brief Morning Brief! 🎙🎙".split(),
    "a\u00a0b",
]
AUDIO_LINKS = [
    "a.mp3",
    "b.m4a?x=1",
    "c.wav",
    "d.MP3",
    "e.mp3 ",
    "f.mp3\n",
    "g.mp3x",
    "",
    None,
    "h.mp3",
    "i.mp3",
]
OUTPUT_URIS = [
    *(
        f"{scheme}://media/desk/country={c}/{n}.txt"
        for scheme in ("az", "x+s3")
        for c in ("us", "pl")
        for n in range(9)
    ),
    *(
        "s3://media",
        "az://",
        "AZ://media/a.txt",
        "https://host/a.txt",
        "s3+://media/b.txt",
        "+az://media/c://d.txt",
    ),
    *(
        "plain.txt",
        " ",
        "",
        None,
        "s3://media/../../escape.txt",
        "s3://media/desk/country=us/0.txt/below.txt",
    ),
]
INPUT_URIS = [
    *(
        "https://h/a.mp3?x=/y",
        "http+http://h/b.mp3",
        "s3://b/c.wav",
        "a+az://b/d.wav",
        "https://h/e.mp3",
    ),
    *(
        "https+://h/f",
        "x+https://h/a.mp3",
        "ftp://h/a",
        "s3:///a",
        "a+b+s3://u/k",
        "://u/k",
        "",
        None,
        7,
        {"url": "x"},
    ),
]


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def instant(self, days=DAYS):
        return START + timedelta(
            days=self.pick(days), seconds=self.pick((0, 0.25, 1, 43200, 86399.999999))
        )

    def speech(self, max_words=8):
        return self.pick((" ", "  ", "\t")).join(
            self.some(lambda: self.pick(WORDS), max_words)
        )

    def sparse(self, **fields):
        """Return ``fields`` with some entries randomly dropped or set to null."""
        return {
            name: None if self.chance(0.05) else value
            for name, value in fields.items()
            if self.chance(0.95)
        }

    def document(self, value):
        text = json.dumps(
            value, indent=self.pick((None, 2)), ensure_ascii=self.chance(0.5)
        )
        malformed = (
            text[:-1],
            text[: len(text) // 2],
            text + "x",
            text + text,
            text.replace('"', "'"),
            "",
            "null",
            "7",
        )
        wrong_schema = (
            f"[{text}]"
            if isinstance(value, dict)
            else '{"input": "s3://a/b", "output": "s3://a/c"}'
        )
        return (
            self.pick((*malformed, wrong_schema))
            if self.chance(0.15)
            else self.pick((text, f" \n{text}\n"))
        )

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def scrape(self, job_id, days=DAYS):
        chart_key = dict(
            zip(("source", "platform", "country", "sort_by"), self.pick(CHART_LISTS))
        )
        return {"job_id": job_id, **chart_key, "scraped_at": self.instant(days)}

    def charts(self):
        scrapes = [self.scrape(job_id) for job_id in range(110)]
        entries = [
            {
                **scrape,
                "rank": rank,
                "podcast_title": self.pick(EDGE_CASE_TITLES),
                "itunes_id": None,
            }
            for scrape in scrapes[8:]
            for rank in [*range(1, self.pick((4, *[9] * 5, *[20] * 9))), 64, 5000]
            if self.chance(0.9)
        ]
        for entry in entries:
            default_id = ITUNES_IDS[
                7 + EDGE_CASE_TITLES.index(entry["podcast_title"]) // 2
            ]
            entry["itunes_id"] = self.pick(
                ITUNES_IDS if self.chance(0.01) else [default_id, *ITUNES_IDS[:3]]
            )
        plans = [
            {
                "source": source,
                "platform": "orvella",
                "countries": self.pick(
                    (["us", "pl", "us"], ["xx", None, "us"], ["us"], None, [])
                ),
                "genres": self.pick(
                    (["news", "top_podcasts"], ["news", None, "news"], None)
                ),
            }
            for source in ("alpha", "beta", "delta") * 3
        ]
        return {
            "scrape_jobs": [
                {**scrape, "status": self.pick(("success", "failed"))}
                for scrape in scrapes[:-4]
            ],
            "chart_entries": self.with_copies(entries),
            "chart_plans": self.with_copies(plans),
        }

    def title_markup(self):
        edge_cases = (
            "&amp;lt; &eacute;&#233;&#xE9;&nbsp;",
            "\n <b>A</b><br> <span>B</span>\tC ",
            "A<!-- <b> -->B",
            "&am<i></i>p;",
        )
        return (
            self.pick(edge_cases)
            if self.chance(0.2)
            else escape(self.pick(EDGE_CASE_TITLES) or "")
        )

    def cards(self):
        def make_card():
            test_id = "product-lockup-title"
            attributes = self.pick(
                (f'data-testid="{test_id}"', f"title='a > b' data-testid='{test_id}'")
            )
            non_matching_span = '<span data-testid="product-lockup-title2" x-data-testid="product-lockup-title">no</span>'
            return f'<div><img src="x"><span {attributes}>{self.title_markup()}</span>{non_matching_span}</div>'

        def make_shelf(label):
            return f"<div class='shelf' aria-label='{label}'><div></div>{''.join(self.some(make_card, 12))}</div>"

        in_comment, in_script = (
            make_shelf("Top Shows").replace("--", "") for _ in range(2)
        )
        hidden = f"<!-- {in_comment} --><script>s = `{in_script}`</script><p title=\"<div aria-label='Top Shows'>\"></p>"
        return (
            hidden
            + make_shelf("New")
            + make_shelf(self.pick(["Top Shows"] * 5 + ["top shows"]))
            + make_shelf("Top Shows 2")
        )

    def table(self):
        def make_row():
            link = (
                f"<a href='/x' data-testid=\"podcastTitle\">{self.title_markup()}</a>"
            )
            second_link = link.replace("</a>", "!</a>")
            valid_cells = f"<td>9</td><td><p><a href='/ad'>ad</a>{link}{second_link}</p></td><td>{link}</td>"
            nested = (
                f"<td><table><tr><td></td><td>{link}</td></tr></table></td><td></td>"
            )
            edge_cases = (
                f"<th>1</th><td>{link}</td>",
                f"<td>1</td><th>{link}</th>",
                f"<td>{link}</td>",
                nested,
                "",
            )
            return f"<tr class='r'>{self.pick(edge_cases) if self.chance(0.3) else valid_cells}</tr>"

        return f"<a data-testid='podcastTitle'>outside</a><table><tbody>{''.join(self.some(make_row, 14))}</tbody></table>"

    def embedded(self):
        shows = self.some(
            lambda: self.sparse(
                position=3,
                name=self.pick(EDGE_CASE_TITLES),
                itunes_id=self.pick((5, 2**40)),
            ),
            14,
        )
        chart = self.pick([shows] * 8 + [None, {"name": "x"}])
        data = self.document({"props": {"pageProps": {"podcasts": chart}}})
        script = f"<script type='a/b' id='__NEXT_DATA__'>{data}</script>"
        scripts = self.pick(
            [script] * 5 + ["", script + '<script id="__NEXT_DATA__">{}</script>']
        )
        return f"<div role='{self.pick(['list'] * 7 + ['listbox'])}'></div><script>var a = 1;</script>{scripts}"

    def pages(self):
        pages = []
        for job_id in range(500, 560):
            layout = self.pick(["cards", "table", "embedded"] * 5 + ["carousel"])
            body = getattr(self, layout, self.cards)()
            html = (
                None
                if self.chance(0.05)
                else f"<!DOCTYPE html>\n<html><body>{body}</body></html>"
            )
            pages.append(
                {
                    **self.scrape(job_id, (6, 7, 8)),
                    "layout": layout,
                    "url": "https://x.example",
                    "html": html,
                }
            )
        empty_pages = [
            {**pages[0], **self.scrape(600 + day, (day,)), "html": None}
            for day in (5, 9)
        ]
        return {"chart_pages": self.with_copies(pages + empty_pages)}

    def search_payload(self, api, term):
        def make_hit():
            title = term if self.chance(0.6) else self.pick(EDGE_CASE_TITLES)
            genres = self.some(lambda: self.pick(("News", "Comedy", "news", None)), 3)
            podcast_id = self.pick((9, 10, 11, 12, 13, 100))
            if api == "store":
                return self.sparse(
                    collectionId=podcast_id, collectionName=title, genres=genres
                )
            return self.sparse(
                id=podcast_id,
                title=title,
                categories={str(9 - n): genre for n, genre in enumerate(genres)},
            )

        return self.sparse(
            **{"results" if api == "store" else "feeds": self.some(make_hit, 5)}
        )

    def episode_payload(self, api):
        def make_episode():
            release_epoch = (
                START_EPOCH
                + self.random.randrange(9) * 86400
                + self.pick((-1, 0, 0, 43200, 50000, -(10**10)))
            )
            episode_id = self.random.randrange(5, 120)
            audio_url = self.pick(AUDIO_LINKS)
            if api == "index":
                time_fields = {
                    "datePublished": release_epoch,
                    "duration": self.pick((0, -5, 60, 2**31 - 1)),
                }
                feed_fields = {
                    "feedId": 3,
                    "feedTitle": "Feed",
                    "transcriptUrl": "t.srt",
                }
                return self.sparse(
                    id=episode_id,
                    title=self.speech(),
                    enclosureUrl=audio_url,
                    **time_fields,
                    **feed_fields,
                )
            text = f"{datetime.fromtimestamp(release_epoch, UTC):%Y-%m-%dT%H:%M:%S}"
            date = self.pick(
                (
                    f"{text}Z",
                    f"{text}.999Z",
                    f"{text}-02:30",
                    text,
                    "2024-02-30T00:00:00Z",
                    "soon",
                    "",
                )
            )
            duration_ms = self.pick((500, 1500, 2500, 2501, 0))
            return self.sparse(
                trackId=episode_id,
                trackName="t",
                releaseDate=date,
                trackTimeMillis=duration_ms,
                trackViewUrl=audio_url,
            )

        return self.sparse(
            **{"results" if api == "store" else "items": self.some(make_episode, 20)}
        )

    def responses(self):
        rows = []
        for response_id in range(330):
            api = self.pick(("store", "index"))
            endpoint = self.pick(["search"] * 6 + ["episodes"] * 3 + ["recent"])
            keys = {
                "search": EDGE_CASE_TITLES,
                "episodes": ("9", "10", "11", "12", "1", "", None),
                "recent": (None,),
            }
            key = self.pick(keys[endpoint])
            body = (
                self.search_payload(api, key)
                if endpoint == "search"
                else self.episode_payload(api)
            )
            payload = self.document(body)
            status = self.pick([200] * 12 + [500, None])
            request = {
                "api": api,
                "endpoint": endpoint,
                "request_key": key,
                "fetched_at": self.instant(),
            }
            response = {
                "http_status": status,
                "payload": None if self.chance(0.03) else payload,
            }
            rows.append({"response_id": response_id, **request, **response})
        spoken_titles = (
            "Morning Brief",
            "morning BRIEF!",
            "brief morning brief",
            "The Cats",
        )
        feeds = json.dumps(
            {
                "feeds": [
                    {"id": 200 + n, "title": title}
                    for n, title in enumerate(spoken_titles)
                ]
            }
        )
        search = {
            "response_id": 999,
            "api": "index",
            "endpoint": "search",
            "request_key": "spoken",
            "payload": feeds,
        }
        return {
            "api_responses": [
                *self.with_copies(rows),
                {**search, "fetched_at": START, "http_status": 200},
            ]
        }

    def control_files(self):
        def make_job():
            timestamps = (
                "2024-09-05 10:00:00",
                "2024-02-30 10:00:00",
                "2024-9-5 10:00:00",
                "2024-09-05 10:00:00\n",
                5,
            )
            epochs = (
                START_EPOCH,
                START_EPOCH - 1,
                START_EPOCH + 10**6,
                -62135596800,
                10**12,
                "1",
                1.5,
            )
            fields = self.sparse(
                input=self.pick(INPUT_URIS[:6] * 3 + INPUT_URIS),
                output=self.pick(OUTPUT_URIS),
                scraped_at=self.pick(
                    (*timestamps, "0001-01-01 00:00:00", "2024-09-05 24:00:00")
                ),
                fetched_at=self.pick(timestamps[:1] * 4 + timestamps),
                episode_id=self.pick((1, 2**40, "3")),
                episode_title=self.pick(("Title", "", 4)),
                release_date=self.pick(epochs),
                duration=self.pick((0, -1, 30, 700, 3000, "60", True)),
            )
            show_fields = {
                "podcast_id": ("9", "10", "", 9),
                "country": ("us", "pl", None),
                "borda_score": (0.5, 1, "1"),
            }
            fields |= {
                name: random.Random(repr((name, fields))).choice(values)
                for name, values in show_fields.items()
            }
            return (
                self.pick((None, 5, json.dumps(fields), [fields]))
                if self.chance(0.05)
                else fields
            )

        watermarks = (
            "2024-09-05T00:00:00.9",
            "2024-09-05T02:00:00+02:00",
            "2024-09-05T00:00:01Z",
        )
        watermarks += ("2024-09-05", "2024-13-01T00:00:00", 5)
        bodies = {
            "loose.txt": "",
            "my_batch_job.json": self.document([make_job()]),
            "f0/deep/latest.json": "{}",
        }
        for folder in range(14):
            bodies[f"f{folder + 1}/latest.json"] = self.document(
                self.sparse(timestamp="x", ISO_date=self.pick(watermarks))
            )
            bodies |= {
                f"f{folder}/{n}/batch_job.json": self.document(self.some(make_job, 9))
                for n in range(2)
            }
        return {
            "control_files": [
                {"path": p, "written_at": self.instant(), "body": b}
                for p, b in bodies.items()
            ]
        }

    def task_events(self):
        statuses = [
            "queued",
            "started",
            "started",
            *["progress"] * 6,
            "complete",
            "failed",
            "timed_out",
        ]
        messages = ("0%", "at 7% of 99%", "12.5%", "007%", "250%", "9" * 30 + "%")
        messages += ("40 %", "٣%", "%", None, "60%", "30%")
        events = []
        for task in range(70):
            start_ts = START + timedelta(minutes=self.random.randrange(1380, 1500))
            is_happy_path = task % 3 == 0
            for status in (
                ("queued", "started", "complete")
                if is_happy_path
                else self.some(lambda: self.pick(statuses), 24)
            ):
                ts = start_ts + timedelta(
                    seconds=self.pick(
                        (0, 0, 0.5, 59.999999, 60, 300, 600, 600.000001, 1200, 1900)
                    )
                )
                received_at = ts + timedelta(
                    seconds=self.pick((0, 0, 1, 600, 600.000001, 20000))
                )
                uris = (
                    {
                        "input_uri": self.pick(AUDIO_LINKS),
                        "output_uri": self.pick(OUTPUT_URIS),
                    }
                    if status == "queued"
                    else {}
                )
                attempt = 0 if is_happy_path else self.pick((0, 0, 0, 1, 2, 3))
                fields = {
                    "task_id": f"t{task}",
                    "attempt": attempt,
                    "status": status,
                    "message": self.pick(messages),
                }
                events.append({**fields, "ts": ts, "received_at": received_at, **uris})
        self.random.shuffle(events)
        return {
            "task_events": self.with_copies(
                [{**event, "event_id": n} for n, event in enumerate(events)]
            )
        }

    def speech_segments(self):
        tasks = range(30, 75)
        attempts = (0, 0, 1, 3)
        chunks = (0, 1, 2, 4, 700)
        keys = {
            (self.pick(tasks), self.pick(attempts), self.pick(chunks))
            for _ in range(130)
        }
        rows = [
            {
                "task_id": f"t{task}",
                "attempt": attempt,
                "chunk_idx": chunk,
                "seg_idx": seg_idx,
                "chunk_count": max(5, chunk + 1),
                "chunk_duration": self.pick((None, 0.0, 599.5, 600.25, 1e-3)),
                "start_s": self.pick((0.0, 59.99, 300.5)),
                "end_s": self.pick((0.0, 60.0, 174.0, 599.999)),
                "text": self.pick(
                    (None, "", f" {self.speech()}\t", "\u00a0x\u00a0", "two\nlines")
                ),
                "emitted_at": self.instant(),
            }
            for task, attempt, chunk in sorted(keys)
            for seg_idx in self.random.sample(range(12), self.random.randint(1, 4))
        ]
        return {"speech_segments": self.with_copies(rows)}

    def transcript(self):
        lines, end = [], self.pick((0, 0, 100 * 3600))
        for _ in range(self.pick((0, 1, 2, 30, 60))):
            start = max(0, end + self.pick([0] * 8 + [6, 7, -30]))
            end = max(0, start + self.pick((3, 5, 0, -2)))
            time_range = " --> ".join(
                f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}" for s in (start, end)
            )
            edge_cases = (
                "🎙" * 1399,
                "x" * 1400,
                "y" * 1401,
                "",
                "",
                " ",
                "[00:00:01 --> 00:00:02] a\u2028b\x85",
            )
            text = (
                self.pick(edge_cases)
                if self.chance(0.25)
                else self.speech(self.pick((6, 90)))
            )
            malformed = (
                f"[{time_range}]",
                f"[{time_range}]x",
                f" [{time_range}] x",
                "[0:00:01 --> 0:00:02] x",
                "",
                "stray",
            )
            lines.append(
                self.pick(malformed) if self.chance(0.1) else f"[{time_range}] {text}"
            )
        line_ending = self.pick(("\n", "\r\n", "\r"))
        return line_ending.join(lines) + self.pick((line_ending, ""))

    def transcript_files(self):
        file_numbers = (*range(5), *range(20, 30))
        paths = [
            f"media/desk/country={country}/{number}.txt"
            for country in ("us", "pl")
            for number in file_numbers
        ]
        files = [
            {
                "path": path,
                "podcast_id": self.pick(("9", "10", "11", "", None)),
                "written_at": self.instant(range(12)),
                "body": self.transcript(),
            }
            for path in [*paths, "media/b.txt", "media/country=de"]
        ]
        for repeats in (4, 5, 6):
            body = "".join(
                f"[01:00:0{second} --> 01:00:09] set phrase\n"
                for second in range(repeats)
            )
            files.append(
                {
                    **files[0],
                    "path": f"media/desk/country=us/{repeats + 1}.txt",
                    "body": body,
                }
            )
        return {"transcript_files": files}

    def paragraph_files(self):
        def make_paragraph():
            text = self.pick(
                (self.speech(20), " ", "s ss cafe\u0301s x²\u2003the a_b ΟΔΟΣ")
            )
            ids = {
                "episode_id": self.pick(("e1", "e2", None)),
                "segment_id": self.pick((7, None)),
            }
            return self.sparse(start=1, end=2.5, text=text, **ids)

        files = [
            {
                "path": f"p/{number}.json",
                "written_at": self.instant(),
                "body": self.document(self.some(make_paragraph, 8)),
            }
            for number in range(30)
        ]
        return {"paragraph_files": files}

    def lexicon(self):
        lemmas = [("cats", "cat"), ("cats", "Cat"), ("running", "ran"), ("ran", "run")]
        lemmas += [("Brief", "x"), ("42", None), ("s", "the"), ("is", "be")]
        rows = [
            {"form": form, "lemma": lemma, "is_stopword": False}
            for form, lemma in lemmas
        ]
        rows += [{"form": form, "is_stopword": True} for form in ("THE", "is", "And")]
        return {"lexicon": self.with_copies(rows)}

    def log_requests(self):
        def make_line():
            prefixes = ("2024-09-05 10:00:00 ", "9999-99-99 99:99:99 ", "  at ")
            levels = ("[INFO] ", "[WARNING] ", "[ERROR] ", "[error] ", "[ERROR]")
            messages = ("lost 12 of 345", "lost 1 of 2\r", "", "٣ [ERROR] x")
            return self.pick(prefixes) + self.pick(levels) + self.pick(messages)

        def make_body():
            logs = "\n".join(self.some(make_line, 6)) if self.chance(0.9) else ["line"]
            return self.document(
                self.sparse(
                    aciName=self.pick(("ranker", "ranker", "a/b", " ", "", 5)),
                    logs=logs,
                )
            )

        rows = [
            {"request_id": n, "received_at": self.instant((0, 1)), "body": make_body()}
            for n in range(90)
        ]
        rows[0]["body"] = None
        return {"log_requests": self.with_copies(rows)}

    def saved_searches(self):
        texts = [
            None,
            "",
            "the is",
            "never spoken",
            "cats unspoken",
            "SET, phrase set",
            *self.some(self.speech, 30),
        ]
        rows = [
            {"search_id": search_id, "text": text}
            for search_id, text in enumerate(texts * 2)
        ]
        return {"saved_searches": self.with_copies(rows)}

    def audio(self):
        units = [
            (1, None, [128, 128]),
            (3, "twin", [0, 255]),
            (2, "up", [0, 255]),
            (4, "down", [255, 0]),
        ]
        valid_wav = encode_wav(self.random.randbytes(4 * 1300 + 1))
        contents = [
            valid_wav,
            encode_wav(bytes([128] * 4 * 600)),
            valid_wav[:-9],
            encode_wav(b""),
            b"<html>Not found</html>",
            None,
        ]
        return {
            "speech_model": [
                dict(zip(("unit_id", "word", "samples"), unit)) for unit in units
            ],
            "audio_files": [
                {"uri": uri, "content": content}
                for uri, content in zip(INPUT_URIS, contents)
            ],
        }


def encode_wav(samples, sample_rate=4):
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as wav_file:
        wav_file.setparams((1, 1, sample_rate, 0, "NONE", ""))
        wav_file.writeframes(samples)
    return buffer.getvalue()


def generate_edge_case_tables(seed=1):
    gen = _EdgeCaseGenerator(seed)
    builders = (
        gen.charts,
        gen.pages,
        gen.responses,
        gen.control_files,
        gen.task_events,
        gen.speech_segments,
    )
    builders += (
        gen.transcript_files,
        gen.paragraph_files,
        gen.lexicon,
        gen.log_requests,
    )
    builders += (gen.saved_searches, gen.audio)
    return {name: rows for builder in builders for name, rows in builder().items()}


def write_tables(tables, output_dir, like):
    """Write each table as Parquet, using the schema of the matching table in the ``like`` directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
